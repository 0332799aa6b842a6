"""Generate one- or two-sentence document descriptions with a language model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.binding import with_pushdown_barrier
from dataproof.functions.paths import file_name
from dataproof.functions.replies import ACTION_OPENERS
from dataproof.functions.text import (
    truncate_to_bytes,
    fill_template,
    join_first_pages,
    skip_lines,
    strip_trailing_newlines,
)
from dataproof.functions.values import is_true
from dataproof.operators.documents.listing import (
    MARKDOWN,
    PDF,
    UNSUPPORTED,
    document_kind,
)
from dataproof.operators.incremental import process_pending, get_pending_inputs
from dataproof.operators.models.generation import GENERATED, Model, generate
from dataproof.sources.sinks import validate_target_path

# The model receives the start of each document, without front matter, truncated to a byte limit.
EXCERPT_PAGES = 5
FRONT_MATTER_LINES = 14
EXCERPT_BYTES = 10_000

PROMPT_TEMPLATE = """\
Say in one or two sentences what this talk teaches.
Title: {title}
Content:
{content}
Description:"""

HOUSE_STYLE_TEMPLATE = (
    f"Answer with the bare text, unquoted, and open with one of: {', '.join(ACTION_OPENERS)}.\n"
    + PROMPT_TEMPLATE
)

EMPTY = "empty"
TIMED_OUT = "timed_out"


def extract_first_pages(pdfs: DataFrame, pages: int = EXCERPT_PAGES) -> DataFrame:
    """Return each PDF's `page_count`, the `text` of its first pages and an extraction `status`.

    The status is 'extracted' on success. Otherwise it is 'timed_out', 'unreadable' or 'blank', and
    the text is null.
    """
    text = join_first_pages(F.col("page_texts"), pages)
    has_text = text.rlike(r"\S")
    failure_status = (
        F.when(_is_timed_out(pdfs), TIMED_OUT)
        .when(F.col("page_texts").isNull(), "unreadable")
        .otherwise("blank")
    )
    return pdfs.select(
        "path",
        F.when(has_text, "extracted").otherwise(failure_status).alias("status"),
        F.array_size("page_texts").alias("page_count"),
        F.when(has_text, text).alias("text"),
    )


def extract_excerpts(
    files: DataFrame,
    pages: int = EXCERPT_PAGES,
    front_matter_lines: int = FRONT_MATTER_LINES,
    max_bytes: int = EXCERPT_BYTES,
) -> DataFrame:
    """Return each file's `path`, `name`, `kind`, `excerpt` and whether it was `truncated`.

    The excerpt is null for unsupported files. The `page_texts` column may be omitted if `files`
    has no PDFs, and `content` may be omitted if it has no Markdown.
    """
    kind = document_kind(F.col("path"))
    page_texts = (
        F.col("page_texts") if "page_texts" in files.columns else F.array(F.lit(""))
    )
    content = F.col("content") if "content" in files.columns else F.lit("")
    source_text = F.when(kind == PDF, join_first_pages(page_texts, pages)).when(
        kind == MARKDOWN, skip_lines(content, front_matter_lines)
    )
    excerpt = strip_trailing_newlines(truncate_to_bytes(F.col("opening"), max_bytes))
    return files.withColumn("opening", with_pushdown_barrier(source_text)).select(
        "path",
        file_name(F.col("path")).alias("name"),
        kind.alias("kind"),
        with_pushdown_barrier(excerpt).alias("excerpt"),
        (F.octet_length("opening") > max_bytes).alias("truncated"),
    )


def with_prompts(documents: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Add a `prompt` to the output of `extract_excerpts` by filling in `{title}` and `{content}`.

    The prompt is null if the excerpt is null or empty.
    """
    prompt = fill_template(template, title=F.col("name"), content=F.col("excerpt"))
    return documents.withColumn("prompt", F.when(F.col("excerpt") != "", prompt))


def generate_descriptions(
    files: DataFrame, model: Model, path: str, template: str = HOUSE_STYLE_TEMPLATE
) -> DataFrame:
    """Append descriptions for files missing from the table at `path`; return rows for all `files`.

    Each row has the file's excerpt, `status` ('generated', 'failed', 'empty' or 'unsupported'),
    `attempts` and `description`. The model is not called for empty or unsupported files. Files
    whose conversion timed out are marked 'timed_out' and not stored, so the next run retries them.
    """
    skipped_status = F.when(F.col("kind") == UNSUPPORTED, UNSUPPORTED).otherwise(EMPTY)

    def describe_batch(documents: DataFrame) -> DataFrame:
        return (
            generate(with_prompts(documents, template), model)
            .withColumn("status", F.coalesce("status", skipped_status))
            .withColumnRenamed("response", "description")
        )

    excerpts = extract_excerpts(files.filter(~_is_timed_out(files)))
    stored = process_pending(
        excerpts, ["path"], describe_batch, path, model.requests_per_commit
    )
    descriptions = stored.join(files.select("path"), "path", "left_semi")
    if "timed_out" not in files.columns:
        return descriptions
    timed_out = get_pending_inputs(
        extract_excerpts(files.filter(_is_timed_out(files))), stored, ["path"]
    )
    timeout_cols = {"status": F.lit(TIMED_OUT), "attempts": F.lit(0)}
    return descriptions.unionByName(
        timed_out.withColumns(timeout_cols), allowMissingColumns=True
    )


def index_entry() -> Column:
    """Format an entry as `[name]` with the description on the next line; null if there is none."""
    return fill_template(
        "[{name}]\n{text}", name=F.col("name"), text=F.col("description")
    )


def write_index(descriptions: DataFrame, path: str) -> None:
    """Write the index entries as text, sorted by path, with a blank line after each."""
    validate_target_path(descriptions.sparkSession, path)
    entries = (
        descriptions.dropna(subset="description").orderBy("path").select(index_entry())
    )
    entries.write.mode("overwrite").text(path, lineSep="\n\n")


def description_counts(descriptions: DataFrame) -> DataFrame:
    """Return one row of `generated` and `failed` counts. Files without text count as failed."""
    is_generated = F.col("status") == GENERATED
    return descriptions.agg(
        F.count_if(is_generated).alias("generated"),
        F.count_if(~is_generated).alias("failed"),
    )


def _is_timed_out(files: DataFrame) -> Column:
    return is_true(F.col("timed_out")) if "timed_out" in files.columns else F.lit(False)
