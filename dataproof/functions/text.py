"""Column expressions for tokenizing, truncating and templating text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UTF8_CHAR_BYTES = 4


def words(text: Column) -> Column:
    """Tokenize `text` into lowercase runs of Unicode letters or digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), F.lower)


def skip_lines(text: Column, count: int) -> Column:
    """Return the text after the first `count` newlines; empty if `text` is null or has fewer."""
    return F.coalesce(F.get(F.split(text, "\n", count + 1), count), F.lit(""))


def join_first_pages(pages: Column, count: int) -> Column:
    """Join the first `count` pages with newlines, treating nulls as empty."""
    return F.coalesce(F.array_join(F.slice(pages, 1, count), "\n", ""), F.lit(""))


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate `text` to at most `max_bytes` UTF-8 bytes without splitting a character."""
    lengths = range(max_bytes, max(max_bytes - _MAX_UTF8_CHAR_BYTES, -1), -1)
    prefixes = (
        F.substring(text.cast("binary"), 1, length).cast("string") for length in lengths
    )
    return F.coalesce(*(F.try_validate_utf8(prefix) for prefix in prefixes))


def strip_trailing_newlines(text: Column) -> Column:
    """Strip trailing line feeds from `text`, preserving spaces and carriage returns."""
    return F.rtrim(text, F.lit("\n"))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each `{name}` placeholder in `template` with that column's value, verbatim."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"The template uses {{{name}}}, but only has {sorted(values)}."
            )
        parts.append(values[name])
    return F.concat(*parts)
