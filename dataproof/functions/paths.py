"""Column expressions for `/`-separated file paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dataproof.functions.values import matches_fully


def file_name(path: Column) -> Column:
    """Return the basename of `path`, including the extension."""
    return F.substring_index(path, "/", -1)


def folder_prefix(folder: str) -> str:
    """Return `folder` with exactly one trailing slash, for use as a path prefix."""
    return folder.rstrip("/") + "/"


def relative_to(path: Column, folder: str) -> Column:
    """Return `path` relative to `folder`, assuming it is under that folder."""
    return F.substr(path, F.lit(len(folder_prefix(folder)) + 1))


def is_direct_child(path: Column, folder: str) -> Column:
    """Check whether `path` is directly in `folder` rather than in a subfolder."""
    prefix = folder_prefix(folder)
    return path.startswith(prefix) & (F.locate("/", path, len(prefix) + 1) == 0)


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether `name` matches a glob, where `*` matches any text and `?` one character."""
    wildcards = {"*": ".*", "?": "."}
    regex = "".join(wildcards.get(char) or re.escape(char) for char in pattern)
    return matches_fully(name, f"(?s:{regex})")


def output_path(path: Column, old_extension: str, new_extension: str) -> Column:
    """Replace the first occurrence of `old_extension` in the file name, even if not a suffix.

    This matches how existing thumbnails are named: `a.pdf.old.pdf` maps to `a.jpg.old.pdf`. The
    folder is never changed.
    """
    name = file_name(path)
    folder = F.substring(path, 1, F.length(path) - F.length(name))
    return F.concat(
        folder, F.array_join(F.split(name, re.escape(old_extension), 2), new_extension)
    )
