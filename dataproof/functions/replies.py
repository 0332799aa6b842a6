"""Classification and validation of language model replies."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dataproof.functions.text import strip_trailing_newlines

ACCEPTED = "accepted"
RETRY = "retry"
FAILED = "failed"

# Model clients report transient errors anywhere in a reply and permanent errors at a line start.
RETRY_MARKER = "Error:"
FAILURE_MARKER = "ERROR:"

# Opening phrases that the style guide allows for a description.
ACTION_OPENERS = ("Learn how", "Explore", "See how", "Discover")

_ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def reply_text(reply: Column) -> Column:
    """Strip trailing newlines from a reply, treating null as empty."""
    return strip_trailing_newlines(F.coalesce(reply, F.lit("")))


def classify_reply(reply: Column) -> Column:
    """Classify as `RETRY` (empty or transient error), `FAILED` (permanent error) or `ACCEPTED`."""
    text = reply_text(reply)
    return (
        F.when((text == "") | text.contains(RETRY_MARKER), RETRY)
        .when(F.concat(F.lit("\n"), text).contains("\n" + FAILURE_MARKER), FAILED)
        .otherwise(ACCEPTED)
    )


def style_checks(description: Column) -> dict[str, Column]:
    """Build the style guide checks: one or two sentences, an action opener and no double quotes."""
    text = F.trim(description, F.lit(_ASCII_WHITE_SPACE))
    is_unterminated = ~F.right(text, F.lit(1)).isin("", ".", "!", "?")
    num_sentences = F.regexp_count(
        text, F.lit(r"[.!?](?=\s|\z)")
    ) + is_unterminated.cast("int")
    has_opener = text.rlike(rf"\A(?:{'|'.join(map(re.escape, ACTION_OPENERS))}) ")
    has_quotes = text.rlike('["\u201c\u201d]')
    return {
        "sentences": num_sentences,
        "has_opener": has_opener,
        "has_quotes": has_quotes,
        "passed": num_sentences.between(1, 2) & has_opener & ~has_quotes,
    }
