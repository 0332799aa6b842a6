"""Benchmark decontamination by multi-pattern search (Wu and Manber, 1994), with words as symbols.

A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased. Every n-gram of
`window` words in a benchmark item is a pattern; a shorter item forms a single pattern.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.values import quoted
from dataproof.llm.support.arrays import (
    count_distinct,
    hash_sequences,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from dataproof.llm.support.scratch import materialize
from dataproof.llm.support.tasks import cache_per_worker, make_text_udf, as_text_column
from dataproof.llm.support.words import Words, split_words
from dataproof.operators.skew import skew_safe_join, prefix_scan

WINDOW = 10
PART_BYTES = 4 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 64
_SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
_SPAN = ", ".join(f"{name} long" for name in _SPAN_FIELDS)
_MATCH = f"struct<n_words long, spans array<struct<{_SPAN}>>, item_ids array<string>>"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find the passages that each row of `docs` shares with `benchmark (item_id, text)`.

    Returns the id column, `n_words`, `n_hit` (words covered by any match), `spans` (sorted,
    half-open word and UTF-8 byte ranges) and `item_ids` (distinct, as sorted strings).

    The documents are not shuffled. Workers load `part_bytes` of the benchmark at a time, plus one
    item. A larger benchmark takes one pass per part, and spans from different parts may overlap.

    Null and empty texts have no words or hits, and null and empty items match nothing. An item
    with a null id produces hits but is omitted from `item_ids`. Texts are never truncated. Every
    input row yields an output row, including duplicates and rows with null ids. An empty benchmark
    produces no matches.
    """
    df = docs.select(quoted(id_column).alias("carried"), as_text_column(text_column))
    return _with_matches(df, benchmark, window, part_bytes).select(
        F.col("carried").alias(id_column),
        "n_words",
        _count_covered_words(F.col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `detect_contamination` finds no match."""
    df = docs.select(F.struct("*").alias("carried"), as_text_column(text_column))
    matches_df = _with_matches(df, benchmark, window, part_bytes)
    return matches_df.filter(F.size("spans") == 0).select("carried.*")


def _with_matches(
    df: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def search(part: DataFrame) -> DataFrame:
        items = part.toArrow()
        get_matcher = cache_per_worker(df.sparkSession, lambda: _Matcher(items, window))
        match = make_text_udf(lambda texts: get_matcher().search(texts), _MATCH)("text")
        matches_df = df.select(
            "carried", F.sha2("text", 256).alias("digest"), match.alias("match")
        )
        return matches_df.select("carried", "digest", "match.*")

    first_part, *other_parts = _split_benchmark(benchmark, part_bytes)
    result_df = search(first_part)
    array_cols = ("spans", "item_ids")
    if other_parts:
        hit_dfs = (
            search(part).filter(F.size("spans") > 0).select("digest", *array_cols)
            for part in other_parts
        )
        extra_hits = reduce(
            DataFrame.union, [materialize(hit_df.distinct()) for hit_df in hit_dfs]
        )
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in array_cols
        )
        result_df = skew_safe_join(
            result_df, extra_hits.groupBy("digest").agg(*agg_exprs), "digest"
        ).withColumns(
            {
                name: F.coalesce(F.concat(name, f"more_{name}"), name)
                for name in array_cols
            }
        )
    return result_df.withColumns(
        {
            "spans": F.sort_array("spans"),
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
        }
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), as_text_column("text")
    ).filter("text != ''")
    sized_df = items.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    total_bytes = sized_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items]
    hashed_df = sized_df.withColumn("draw", F.xxhash64("item_id", "text"))
    offsets_df = prefix_scan(
        hashed_df, [], "draw", F.shiftright("draw", 54), {"before": "bytes"}
    )
    parts_df = materialize(
        offsets_df.withColumn("part", F.expr(f"before div {part_bytes}"))
    )
    num_parts = parts_df.agg(F.max("part")).first()[0] + 1
    return [
        parts_df.filter(F.col("part") == i).select(*items.columns)
        for i in range(num_parts)
    ]


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end_word"])
        num_words = (
            acc["words"] + max_end - F.greatest(acc["reach"], span["start_word"])
        )
        return F.struct(num_words.alias("words"), max_end.alias("reach"))

    return F.aggregate(
        spans, F.expr("named_struct('words', 0L, 'reach', 0L)"), merge_span
    )["words"]


class _Matcher:
    """Multi-pattern matcher for a set of benchmark items.

    Each pattern length has its own tables, so short items do not slow the search for longer ones.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks(), _SEPARATORS, lower=True)
        self._item_ids = items["item_id"].combine_chunks()
        self._symbols: dict[bytes, int] = {}
        tokens = words.spelled(np.s_[:])
        token_ids = (
            self._symbols.setdefault(token, len(self._symbols)) for token in tokens
        )
        symbols = np.fromiter(token_ids, np.int32)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            num_windows = words.counts[item_idx] - length + 1
            starts = concat_ranges(words.offsets[item_idx], num_windows)
            window_items = np.repeat(item_idx, num_windows)
            self._tables.append(
                _PatternTables(symbols, hashes, starts, window_items, length)
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, merged match spans and matching item ids for each text."""
        words = split_words(texts, _SEPARATORS, lower=True)
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), bool)
        pairs = [np.empty(0, np.int64)]
        for tables in self._tables:
            starts, pattern_idx = tables.candidates(hashes)
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            is_match = starts + tables.length <= words.offsets[text_idx + 1]
            symbols = self._symbols_of(
                words, _coverage_mask(starts, tables.length, len(hashes))
            )
            for offset in range(tables.length):
                is_match &= (
                    symbols[starts + offset] == tables.patterns[pattern_idx, offset]
                )
            is_hit |= _coverage_mask(starts[is_match], tables.length, len(hashes))
            pairs.append(
                tables.text_item_pairs(text_idx[is_match], pattern_idx[is_match])
            )
        columns = [
            words.counts,
            _build_hit_spans(words, is_hit),
            self._item_lists(pairs, len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])

    def _symbols_of(self, words: Words, mask: np.ndarray) -> np.ndarray:
        """Look up symbol ids by exact bytes, so hash collisions cannot cause false matches."""
        symbols = np.full(len(mask), -1, np.int32)
        symbols[mask] = [self._symbols.get(word, -1) for word in words.spelled(mask)]
        return symbols

    def _item_lists(self, pairs: list[np.ndarray], num_texts: int) -> pa.Array:
        text_idx, item_idx = np.divmod(
            count_distinct(np.concatenate(pairs))[0], 1 << 32
        )
        ids = self._item_ids.take(item_idx)
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        return to_lists(
            ids.drop_null(),
            lengths_to_offsets(np.bincount(text_idx[has_id], minlength=num_texts)),
        )


class _PatternTables:
    """Wu-Manber shift table and suffix buckets for the distinct patterns of one length."""

    def __init__(
        self,
        symbols: np.ndarray,
        hashes: np.ndarray,
        starts: np.ndarray,
        item_idx: np.ndarray,
        length: int,
    ) -> None:
        windows = np.lib.stride_tricks.sliding_window_view(symbols, length)[starts]
        _, unique_idx, pattern_idx = np.unique(
            windows.view(f"V{4 * length}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        self.length = length
        self.patterns = windows[unique_idx]
        pair_patterns, self._items = np.divmod(
            count_distinct(pattern_idx << 32 | item_idx)[0], 1 << 32
        )
        self._item_offsets = lengths_to_offsets(np.bincount(pair_patterns))

        self._block = min(max(length // 2, 1), _BLOCK_WORDS)
        self._slot_bits = max(16, len(unique_idx).bit_length() + 3)
        ends = starts[unique_idx] + length - 1
        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(1 << self._slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(hashes, ends - shift)] = shift
        keys = self._bucket_keys(hashes, ends)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate start positions and the index of the pattern to verify at each one.

        The scan is vectorized across multiple cursors, each covering its own range of words.
        """
        cursors = np.arange(self.length - 1, len(hashes), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(hashes))
        candidate_ends = [np.empty(0, np.int64)]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        ends = np.concatenate(candidate_ends)
        keys = self._bucket_keys(hashes, ends)
        offsets = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - offsets
        return (
            np.repeat(ends - self.length + 1, sizes),
            self._bucketed[concat_ranges(offsets, sizes)],
        )

    def text_item_pairs(
        self, text_idx: np.ndarray, pattern_idx: np.ndarray
    ) -> np.ndarray:
        """Return `text_idx << 32 | item_idx` for each item containing a pattern found in a text."""
        text_idx, pattern_idx = np.divmod(
            count_distinct(text_idx << 32 | pattern_idx)[0], 1 << 32
        )
        offsets = self._item_offsets[pattern_idx]
        sizes = self._item_offsets[pattern_idx + 1] - offsets
        return (
            np.repeat(text_idx, sizes) << 32
            | self._items[concat_ranges(offsets, sizes)]
        )

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block_hashes = hash_sequences(
            [hashes[ends - offset] for offset in range(self._block)]
        )
        return (block_hashes >> (64 - self._slot_bits)).view(np.int64)

    def _bucket_keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build sort keys with the suffix bucket in the high bits and a pattern hash in the low."""
        pattern_hashes = hash_sequences(
            [hashes[ends - offset] for offset in range(self.length)]
        )
        return self._slots(hashes, ends) << 32 | (pattern_hashes >> 32).view(np.int64)


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    for offset in range(length):
        mask[starts + offset] = True
    return mask


def _build_hit_spans(words: Words, is_hit: np.ndarray) -> pa.Array:
    hit_idx = np.flatnonzero(is_hit)
    text_idx = np.searchsorted(words.offsets, hit_idx, "right") - 1
    is_start = (hit_idx == words.offsets[text_idx]) | ~is_hit[hit_idx - 1]
    first = hit_idx[is_start]
    last = hit_idx[np.roll(is_start, -1)]
    text_idx = text_idx[is_start]
    fields = [
        first - words.offsets[text_idx],
        last + 1 - words.offsets[text_idx],
        words.starts[first] - words.text_starts[text_idx],
        words.starts[last] + words.lengths[last] - words.text_starts[text_idx],
    ]
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(words.counts)))
    return to_lists(pa.StructArray.from_arrays(fields, _SPAN_FIELDS), offsets)
