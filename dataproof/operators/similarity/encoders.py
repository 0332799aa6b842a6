"""Encoders that convert text to embeddings.

An encoder is any function from a text column to an embedding column: either a numeric array
(dense) or a map from term to non-negative weight (sparse).
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.binding import bind
from dataproof.functions.text import words
from dataproof.operators.skew import skew_safe_join

Encoder = Callable[[Column], Column]
BatchModel = Callable[[list[str]], Sequence[Sequence[float]]]


def word_counts(text: Column) -> Column:
    """Return a sparse bag-of-words embedding that maps each word to its count."""
    return _count_values(words(text))


def hashed_words(text: Column, dimensions: int = 64) -> Column:
    """Return a dense unit vector using signed feature hashing (Weinberger et al., 2009).

    No model is required. The first byte of a word's MD5 digest selects one of up to 256 components
    and the second determines its sign. Text with no words produces the zero vector.
    """
    if not 0 < dimensions <= 256:
        raise ValueError("One byte of the digest can address from 1 to 256 components.")

    def hash_word(word: Column) -> Column:
        digest_prefix = F.conv(F.substring(F.md5(word), 1, 4), 16, 10).cast("int")
        return bind(
            digest_prefix,
            lambda value: F.shiftright(value, 8) % dimensions * 2 + value % 2,
        )

    def build_vector(counts: Column) -> Column:
        def get_count(key: Column) -> Column:
            return F.coalesce(F.try_element_at(counts, key), F.lit(0))

        indices = F.sequence(F.lit(0), F.lit(dimensions - 1))
        return F.transform(indices, lambda i: get_count(2 * i) - get_count(2 * i + 1))

    return l2_normalize(
        bind(_count_values(F.transform(words(text), hash_word)), build_vector)
    )


def model_encoder(load_model: Callable[[], BatchModel]) -> Encoder:
    """Wrap a model as an encoder. `load_model` runs once per task and returns a batch function."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            yield pa.array(
                list(model(texts.fill_null("").to_pylist())), pa.list_(pa.float32())
            )

    return lambda text: F.arrow_udf(encode, "array<float>")(text)


def tf_idf(documents: DataFrame, keys: Sequence[str], text: Column) -> DataFrame:
    """Return `keys` and a sparse TF-IDF `embedding` for each document with at least one word."""
    term_freqs = documents.select(
        *keys, F.explode(word_counts(text)).alias("word", "count")
    )
    doc_freqs = term_freqs.groupBy("word").agg(F.count("*").alias("texts"))
    weight = (1 + F.log("count")) * F.log((documents.count() + 1) / F.col("texts"))
    return (
        skew_safe_join(term_freqs, doc_freqs, "word")
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", weight))).alias(
                "embedding"
            )
        )
    )


def l2_normalize(vector: Column) -> Column:
    """Scale a numeric array to unit L2 norm. The zero vector is returned unchanged."""

    def scale(values: Column) -> Column:
        l2_norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
        return bind(
            l2_norm,
            lambda norm: F.transform(
                values, lambda v: F.when(norm == 0, v).otherwise(v / norm)
            ),
        )

    return bind(vector.cast("array<double>"), scale)


def _count_values(values: Column) -> Column:
    """Map each array value to its count, using one sort within the row and no shuffle."""

    def count_runs(sorted_values: Column) -> Column:
        def get_run_start(value: Column, index: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(sorted_values, index - 1)), index)

        def build_map(starts: Column) -> Column:
            def build_entry(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(sorted_values))
                return F.struct(sorted_values[start], end - start)

            return F.map_from_entries(F.transform(starts, build_entry))

        return bind(
            F.array_compact(F.transform(sorted_values, get_run_start)), build_map
        )

    return bind(F.sort_array(values), count_runs)
