"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

import random
import string

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dataproof.llm.support.packs import visit_packs
from tests.support import table

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id",
    "key",
    "row",
    "size",
    "score",
    "kept",
    "digest",
    "node",
    "block",
    "draw",
    "bytes",
    "stratum",
    "start",
    "bucket",
    "record",
    "carried",
    "match",
    "rank",
    "count",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text):
    return ascii_lower(text).encode().split()


def generate_prose(
    seed,
    words,
    syllables=("ka", "to", "mi", "ren", "sul", "ob", "an", "de", "ix", "ul"),
):
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [" ".join(tokens[start : start + 12]) for start in range(0, words, 12)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows():
    """Return rows with null, empty, blank, non-ASCII and very long texts, duplicates and null ids."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\v\f\r"),
        (1003, "ÉCOLE École école  ΣΊΣΥΦΟΣ 漢字 🙂 é a\0b"),
        (1004, generate_prose(1004, 200_000)),
        (1005, "x" * 70_000),
        (1006, generate_prose(1006, 30)),
        (1006, generate_prose(1006, 30)),
        (1007, generate_prose(1, 20)),
        (1007, generate_prose(2, 25)),
        (None, generate_prose(3, 40)),
        (None, None),
        (-(1 << 63), "Lowest."),
        ((1 << 63) - 1, "Highest."),
    ]


def with_clashing_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def documents(spark, rows, schema="doc_id long, text string", partitions=3):
    return with_clashing_columns(table(spark, schema, rows).repartition(partitions))


def track_packed_row_counts(monkeypatch, module):
    """Patch `visit_packs` in `module` and return a list that records each call's input row count."""
    row_counts = []

    def visit_packs_spy(df, *args):
        row_counts.append(df.count())
        return visit_packs(df, *args)

    monkeypatch.setattr(module, "visit_packs", visit_packs_spy)
    return row_counts


def make_reference_encoder(encoding):
    """Return a function that encodes a whole text directly with the tokenizer library."""
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file)
    tokenizer.encode_special_tokens = encoding.plain_specials

    def encode(text):
        return [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            encoding.end_id,
        ]

    return encode


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()
