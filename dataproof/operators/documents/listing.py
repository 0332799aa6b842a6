"""Filter file listings by folder, pattern or path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.paths import (
    file_name,
    folder_prefix,
    is_direct_child,
    matches_glob,
)
from dataproof.functions.values import matching_condition_names
from dataproof.sources.tables import create_inline_table

PDF = "pdf"
MARKDOWN = "markdown"
UNSUPPORTED = "unsupported"


def document_kind(path: Column) -> Column:
    """Classify a path as `PDF`, `MARKDOWN` or `UNSUPPORTED` by its case-sensitive suffix."""
    return (
        F.when(path.endswith(".pdf"), PDF)
        .when(path.endswith(".md"), MARKDOWN)
        .otherwise(UNSUPPORTED)
    )


def match_files(listing: DataFrame, folder: str, patterns: Sequence[str]) -> DataFrame:
    """Match glob patterns against the files directly in `folder`.

    Returns one row per `pattern` and matching file, with `name`, `size_bytes` and `file_count`.
    A pattern with no matches gets one row with a null name and a count of 0.
    """
    path = F.col("path")
    matched_patterns = matching_condition_names(
        {pattern: matches_glob(file_name(path), pattern) for pattern in patterns}
    )
    matches = listing.filter(is_direct_child(path, folder)).select(
        F.explode(matched_patterns).alias("pattern"),
        file_name(path).alias("name"),
        "size_bytes",
    )
    all_patterns = create_inline_table(
        listing.sparkSession, {"pattern": list(patterns)}, "pattern string"
    )
    combined = matches.unionByName(all_patterns.distinct(), allowMissingColumns=True)
    file_counts = combined.groupBy("pattern").agg(F.count("name").alias("file_count"))
    return combined.join(F.broadcast(file_counts), "pattern").filter(
        F.col("name").isNotNull() | (F.col("file_count") == 0)
    )


def list_files_with_suffix(listing: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Return files matching the shell glob `*<suffix>` (case-sensitive, excluding hidden files)."""
    path = F.col("path")
    is_hidden = file_name(path).startswith(".")
    return list_top_level_files(listing, folder).filter(
        path.endswith(suffix) & ~is_hidden
    )


def list_top_level_files(listing: DataFrame, folder: str) -> DataFrame:
    """Return all files directly in `folder`. The result may be empty.

    Listings contain only files, so a folder is treated as missing if the listing is non-empty but
    has no files under it. This raises `FileNotFoundError`.
    """
    path = F.col("path")
    if (
        listing.filter(path.startswith(folder_prefix(folder))).isEmpty()
        and not listing.isEmpty()
    ):
        raise FileNotFoundError(f"The listing has no folder {folder}.")
    return listing.filter(is_direct_child(path, folder))


def get_files_by_path(listing: DataFrame, paths: str | Sequence[str]) -> DataFrame:
    """Return the rows for one or more paths, raising `FileNotFoundError` if any is missing."""
    requested = {paths} if isinstance(paths, str) else set(paths)
    files = listing.filter(F.col("path").isin(*requested))
    if missing := requested - {
        row.path for row in files.select("path").distinct().collect()
    }:
        raise FileNotFoundError(
            f"The listing has no file {', '.join(sorted(missing))}."
        )
    return files
