"""Gap detection for numbered sequences."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataproof.operators.quality.checks import TableCheck

# Each bitmap word covers 64 sequence numbers. Each block level shifts off at most 20 more low bits,
# which bounds a window partition to about a million rows regardless of the data.
_WORD_BITS = 6
_BLOCK_BITS = (25, 44, 64)


def no_sequence_gaps(keys: Sequence[str], sequence_column: str) -> TableCheck:
    """Check that `sequence_column` has no gaps between its min and max in each `keys` group.

    Each violation is a range of missing numbers, with `gap_start`, `gap_end` and `missing_count`.
    Duplicates are allowed, and rows with a null key or sequence number are ignored.

    To avoid sorting a whole sequence in one task, numbers are aggregated into bitmaps before any
    shuffle, which exposes the gaps within each word. Each word is then reduced to its min and max,
    and a window finds the gaps between the words of a block. This repeats for larger blocks.
    """

    def find_gaps(df: DataFrame) -> DataFrame:
        ranges = build_sequence_bitmaps(df, keys, sequence_column)
        adjacent_pairs = [_adjacent_numbers_within_words(ranges, keys)]
        for bits in _BLOCK_BITS:
            blocks = ranges.withColumn(
                "block", F.shiftright("low", bits) if bits < 64 else F.lit(0)
            )
            prev_high = F.lag("high").over(
                Window.partitionBy(*keys, "block").orderBy("low")
            )
            adjacent_pairs.append(
                blocks.select(*keys, prev_high.alias("before"), "low")
            )
            ranges = blocks.groupBy(*keys, "block").agg(
                F.min("low").alias("low"), F.max("high").alias("high")
            )
        low, before = F.col("low"), F.col("before")
        return (
            reduce(DataFrame.unionByName, adjacent_pairs)
            .filter(before + 1 < low)
            .select(
                *keys,
                (before + 1).alias("gap_start"),
                (low - 1).alias("gap_end"),
                F.try_subtract(low - 1, before).alias("missing_count"),
            )
        )

    return TableCheck(
        name=f"{sequence_column}_has_no_gaps",
        dimension="completeness",
        details={"column": sequence_column, "keys": ",".join(keys)},
        find=find_gaps,
    )


def build_sequence_bitmaps(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Encode each sequence's observed numbers as one 64-bit mask per `word` of 64 numbers.

    Bitmaps from different loads can be merged in any order with `merge_sequence_bitmaps`. Empty
    words are not stored, so large gaps take no space.
    """
    value = F.col(sequence_column).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_position(value))
    row_bitmaps = df.dropna(subset=[*keys, sequence_column]).select(
        *keys,
        F.shiftright(value, _WORD_BITS).alias("word"),
        bit.alias("mask"),
        value.alias("low"),
        value.alias("high"),
        F.lit(1).alias("records"),
    )
    return merge_sequence_bitmaps(row_bitmaps, keys)


def merge_sequence_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows from `build_sequence_bitmaps` that have the same `keys` and word."""
    return bitmaps.groupBy(*keys, "word").agg(
        F.bit_or("mask").alias("mask"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("records").alias("records"),
    )


def sequence_status(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each sequence's range and its missing and duplicate counts from merged `bitmaps`."""
    first = F.min("low")
    last = F.max("high")
    distinct_count = F.sum(F.bit_count("mask"))
    last_if_complete = first + (distinct_count - 1)
    return bitmaps.groupBy(*keys).agg(
        first.alias("first_seq"),
        last.alias("last_seq"),
        F.try_subtract(last, last_if_complete).alias("missing_count"),
        (F.sum("records") - distinct_count).alias("repeated_count"),
        (last == last_if_complete).alias("complete"),
    )


def _adjacent_numbers_within_words(
    bitmaps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair each observed number (`low`) with the previous one (`before`) in words with a gap."""
    low = F.col("low")
    high = F.col("high")
    numbers = F.col("numbers")
    present = F.filter(
        F.sequence(low, high), lambda n: F.getbit("mask", _bit_position(n)) == 1
    )
    return (
        bitmaps.filter(F.bit_count("mask") <= high - low)
        .select(*keys, present.alias("numbers"))
        .select(*keys, numbers, F.posexplode(numbers).alias("position", "low"))
        .select(*keys, F.get(numbers, F.col("position") - 1).alias("before"), low)
    )


def _bit_position(number: Column) -> Column:
    return F.pmod(number, F.lit(2**_WORD_BITS)).cast("int")
