"""Jobs that process presentation files and free-text narratives.

`folder` is a folder in the `deck_files` table or, with `on_disk`, a filesystem path accessible to
all executors. On disk, PDFs whose conversion exceeds `timeout` are deferred to the next run.

Jobs that need a language model accept it as `model`. The default is an offline stub that
exercises the job end to end but does not generate real descriptions.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.operators.documents import (
    descriptions,
    files,
    listing,
    narratives,
    thumbnails,
)
from dataproof.operators.documents.keywords import extract_annotations
from dataproof.operators.models.clients import busy_describer, local_model
from dataproof.operators.models.generation import Model
from dataproof.plans.common import resolve_output_folder, report
from dataproof.sources.folders import list_folder
from dataproof.sources.sinks import replace_table
from dataproof.sources.tables import read_table

SLIDES = "slides"
DECK_PATTERNS = ("*.pdf", "*.md", "*.jpg", "*.key")

_OFFLINE_DESCRIBER = local_model(busy_describer)


def list_files(
    spark: SparkSession,
    data_dir: str,
    folder: str = SLIDES,
    on_disk: bool = False,
    patterns: Sequence[str] = DECK_PATTERNS,
) -> DataFrame:
    """List and count a folder's top-level files matching each glob pattern."""
    return listing.match_files(
        _load_file_listing(spark, data_dir, folder, on_disk), folder, patterns
    )


def text_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each non-empty Markdown document to a file and read them back as one row per file."""
    documents = _read_markdown(spark, data_dir).filter(F.col("content") != "")
    folder = f"{resolve_output_folder(spark, out_dir)}/documents"
    return files.write_text_files(
        documents.withColumnRenamed("content", "text"), folder, ".md"
    )


def build_prompts(
    spark: SparkSession, data_dir: str, template: str = descriptions.PROMPT_TEMPLATE
) -> DataFrame:
    """Render a prompt template with the title and excerpt of each non-empty Markdown document."""
    prompts = descriptions.with_prompts(
        descriptions.extract_excerpts(_read_markdown(spark, data_dir)), template
    )
    return prompts.filter(F.col("excerpt") != "").select("path", "truncated", "prompt")


def pdf_text_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str = SLIDES,
    on_disk: bool = False,
    pages: int = descriptions.EXCERPT_PAGES,
    timeout: timedelta = files.CONVERSION_TIMEOUT,
) -> DataFrame:
    """Write the text of each PDF's first pages, partitioning unreadable and blank files separately.

    Hidden files are included, and the file extension is matched case-insensitively.
    """
    file_listing = listing.list_top_level_files(
        _load_file_listing(spark, data_dir, folder, on_disk), folder
    )
    pdfs = file_listing.filter(F.lower("path").endswith(".pdf"))
    if on_disk:
        pdfs = files.with_contents(pdfs, folder, pages=pages, timeout=timeout)
    texts = descriptions.extract_first_pages(pdfs, pages)
    return replace_table(
        texts,
        f"{resolve_output_folder(spark, out_dir)}/pdf_texts",
        partition_by="status",
    )


def describe_pdf_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str = SLIDES,
    on_disk: bool = False,
    model: Model = _OFFLINE_DESCRIBER,
    template: str = descriptions.HOUSE_STYLE_TEMPLATE,
    timeout: timedelta = files.CONVERSION_TIMEOUT,
) -> DataFrame:
    """Generate a description for each PDF in a folder, write index entries and report counts."""
    pdfs = listing.list_files_with_suffix(
        _load_file_listing(spark, data_dir, folder, on_disk), folder, ".pdf"
    )
    pdfs = (
        files.with_contents(pdfs, folder, timeout=timeout)
        if on_disk
        else pdfs.drop("content")
    )
    output = resolve_output_folder(spark, out_dir)
    results = descriptions.generate_descriptions(
        pdfs, model, f"{output}/descriptions", template
    )
    descriptions.write_index(results, f"{output}/entries")
    report(descriptions.description_counts(results), output)
    return results.select(
        "path",
        F.octet_length("excerpt").alias("excerpt_bytes"),
        "attempts",
        "status",
        descriptions.index_entry().alias("entry"),
    )


def describe_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    paths: Sequence[str] | str | None = None,
    folder: str = SLIDES,
    on_disk: bool = False,
    model: Model = _OFFLINE_DESCRIBER,
    template: str = descriptions.HOUSE_STYLE_TEMPLATE,
    timeout: timedelta = files.CONVERSION_TIMEOUT,
) -> DataFrame:
    """Generate descriptions by file type for `paths` (default all); reruns skip completed files."""
    documents = _load_file_listing(spark, data_dir, folder, on_disk, recursive=True)
    if paths is not None:
        documents = listing.get_files_by_path(documents, paths)
    if on_disk:
        documents = files.with_contents(documents, folder, timeout=timeout)
    path = f"{resolve_output_folder(spark, out_dir)}/descriptions"
    results = descriptions.generate_descriptions(documents, model, path, template)
    return results.select(
        "path", "kind", "excerpt", "status", "attempts", "description"
    )


def generate_thumbnails(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str = SLIDES,
    on_disk: bool = False,
    render: thumbnails.Renderer | None = None,
    timeout: timedelta = files.CONVERSION_TIMEOUT,
) -> DataFrame:
    """Generate missing first-page previews for the PDFs in a folder and report counts.

    With `on_disk`, each preview is a JPEG that is also written next to its PDF. Otherwise it is
    the first page's text, because the `deck_files` table contains no PDF bytes.
    """
    output = resolve_output_folder(spark, out_dir)
    file_listing = _load_file_listing(spark, data_dir, folder, on_disk)
    image_renderer = files.make_image_renderer(folder, timeout=timeout)
    render = render or (image_renderer if on_disk else thumbnails.first_page_text)
    run = thumbnails.make_thumbnails(file_listing, folder, f"{output}/previews", render)
    if on_disk:
        files.export_images(run.previews, file_listing, folder)
    report(run.counts(), output)
    return run.actions


def thumbnail_audit(
    spark: SparkSession, data_dir: str, folder: str = SLIDES, on_disk: bool = False
) -> DataFrame:
    """Find thumbnails that are empty, older than their PDF, or orphaned."""
    return thumbnails.find_invalid_thumbnails(
        _load_file_listing(spark, data_dir, folder, on_disk), folder
    )


def enrich_narratives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Enrich narratives with topics, entities and a summary from LLM agents, and write the result.

    Without a `model`, these are extracted using corpus-wide term statistics.
    """
    output = resolve_output_folder(spark, out_dir)
    texts = read_table(spark, data_dir, "documents")
    if model:
        enriched = narratives.enrich(texts, "doc_id", model, f"{output}/replies")
    else:
        enriched = extract_annotations(texts, "doc_id").withColumn(
            "failed_calls", F.expr("0L")
        )
    return replace_table(enriched, f"{output}/narratives").select(
        "doc_id",
        F.array_join("topics", ", ").alias("topics"),
        F.array_join("entities", ", ").alias("entities"),
        "summary",
        "failed_calls",
    )


def _load_file_listing(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    on_disk: bool,
    recursive: bool = False,
) -> DataFrame:
    if on_disk:
        return list_folder(spark, folder, recursive)
    return read_table(spark, data_dir, "deck_files")


def _read_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = read_table(spark, data_dir, "deck_files").select("path", "content")
    return texts.filter(F.col("path").endswith(".md"))
