"""Document file I/O: read and write text files, and convert PDFs.

PDFs are converted on the executors by external commands that read one PDF from stdin. The default
commands come from Poppler.
"""

import subprocess
from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.paths import file_name, folder_prefix, relative_to
from dataproof.operators.documents.descriptions import EXCERPT_PAGES
from dataproof.operators.documents.listing import (
    MARKDOWN,
    PDF,
    UNSUPPORTED,
    document_kind,
)
from dataproof.operators.documents.thumbnails import Renderer
from dataproof.sources.folders import (
    is_valid_relative_path,
    list_folder,
    read_files,
    write_files,
)
from dataproof.sources.workspace import stage

PDF_TO_TEXT = ("pdftotext", "-l", "{pages}", "-", "-")
PDF_TO_JPEG = ("pdftoppm", "-jpeg", "-singlefile")
CONVERSION_TIMEOUT = timedelta(minutes=5)


def read_text_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Recursively read files ending in `suffix` as a relative `path`, `name` and full `text`."""
    path = F.col("path")
    listing = list_folder(spark, folder, recursive=True).filter(path.endswith(suffix))
    return read_files(listing.select(path), folder).select(
        relative_to(path, folder).alias("path"),
        file_name(path).alias("name"),
        _decode_utf8(F.col("data")).alias("text"),
    )


def write_text_files(documents: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Write each `text` to its `path` under `folder`, then read the files back and return them.

    If a path escapes the folder, is too long or has a parent directory that could collide with
    another document, the file is stored under the path's hash. The result keeps the original path.
    """
    path = F.col("path")
    is_safe_path = is_valid_relative_path(path) & ~path.contains(f"{suffix}/")
    hashed_path = F.concat(F.lit("renamed/"), F.sha2(path, 256), F.lit(suffix))
    relative_path = F.when(is_safe_path, path).otherwise(hashed_path)
    data = F.col("text").cast("binary")
    write_files(
        documents.select(relative_path.alias("relative"), data.alias("data")), folder
    )

    stored_path = F.concat(F.lit(folder_prefix(folder)), relative_path).alias("path")
    return read_files(
        documents.select(path.alias("original"), stored_path), folder
    ).select(
        F.col("original").alias("path"),
        file_name(F.col("original")).alias("name"),
        _decode_utf8(F.col("data")).alias("text"),
    )


def with_contents(
    listing: DataFrame,
    folder: str,
    pdf_to_text: Sequence[str] = PDF_TO_TEXT,
    pages: int = EXCERPT_PAGES,
    timeout: timedelta = CONVERSION_TIMEOUT,
) -> DataFrame:
    """Read the listed files, adding `content` for Markdown and `page_texts` for readable PDFs.

    The `pdf_to_text` command must end each page with a form feed. Its `{pages}` placeholder is the
    number of pages to convert. PDFs that exceed `timeout` are marked `timed_out`. The result is
    staged so that downstream steps do not rerun the conversion.
    """
    kind = document_kind(F.lower("path"))
    data = F.col("data")
    command = [
        str(pages) if argument == "{pages}" else argument for argument in pdf_to_text
    ]
    page_texts = F.split(
        F.regexp_replace(_decode_utf8(F.col("output")), r"\f\z", ""), "\f"
    )
    markdown = read_files(listing.filter(kind == MARKDOWN), folder)
    pdfs = _convert_files(listing.filter(kind == PDF), folder, command, timeout)
    return stage(
        listing.filter(kind == UNSUPPORTED)
        .unionByName(
            markdown.withColumn("content", _decode_utf8(data)), allowMissingColumns=True
        )
        .unionByName(
            pdfs.withColumn("page_texts", page_texts), allowMissingColumns=True
        )
        .drop("data", "output")
    )


def make_image_renderer(
    folder: str,
    pdf_to_image: Sequence[str] = PDF_TO_JPEG,
    timeout: timedelta = CONVERSION_TIMEOUT,
) -> Renderer:
    """Create a renderer for PDFs in `folder` that adds `preview` bytes and a `failed` flag."""

    def render(pdfs: DataFrame) -> DataFrame:
        preview = F.nullif(F.col("output"), F.lit(b""))
        images = _convert_files(pdfs, folder, pdf_to_image, timeout)
        return images.withColumns({"preview": preview, "failed": preview.isNull()})

    return render


def export_images(previews: DataFrame, listing: DataFrame, folder: str) -> None:
    """Write each stored image to its `output_path` in `folder`, skipping files in `listing`."""
    missing = previews.select("output_path", F.col("preview").alias("data")).join(
        listing, F.col("output_path") == F.col("path"), "left_anti"
    )
    relative_path = relative_to(F.col("output_path"), folder).alias("relative")
    write_files(missing.select(relative_path, "data").dropna(), folder)


def _convert_files(
    listing: DataFrame, folder: str, command: Sequence[str], timeout: timedelta
) -> DataFrame:
    """Run `command` on each file, adding its `output` and a `timed_out` flag.

    The output is null on failure or timeout. A missing executable raises an error.
    """

    def convert_file(content: bytes) -> tuple[bytes | None, bool]:
        options = {
            "capture_output": True,
            "timeout": timeout.total_seconds(),
            "check": True,
        }
        try:
            return subprocess.run(command, input=content, **options).stdout, False
        except subprocess.SubprocessError as error:
            return None, isinstance(error, subprocess.TimeoutExpired)

    def convert_batch(contents: pa.Array) -> pa.Array:
        result_type = pa.struct([("output", pa.binary()), ("timed_out", pa.bool_())])
        return pa.array(map(convert_file, contents.to_pylist()), result_type)

    result = F.arrow_udf(convert_batch, "struct<output binary, timed_out boolean>")(
        "data"
    )
    converted = read_files(listing, folder).withColumn("outcome", result)
    return converted.select(*listing.columns, "outcome.*")


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))
