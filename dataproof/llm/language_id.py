"""Nearest-centroid language identification, with several centroids per language.

Each text is a unit vector of hashed character n-grams, weighted by TF-IDF with logarithmic term
frequency. The centroids are fitted with spherical k-means (Dhillon and Modha, 2001).
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.values import is_true, quoted
from dataproof.llm.support.arrays import (
    count_distinct,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    to_lists,
)
from dataproof.llm.support.sampling import sampling_columns, sample_texts
from dataproof.llm.support.scratch import materialize
from dataproof.llm.support.tasks import (
    make_text_udf,
    as_text_column,
    slice_text_batches,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
TOLERANCE = 0.3

# Indexed by code point. A lookup is several times cheaper than testing each character of a text.
_IS_LETTER = np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
_NGRAM_LENGTHS = (2, 3, 4)
_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
# Knuth's multiplier for hashing 32-bit words.
_MULTIPLIER = np.uint32(2654435761)
_LENGTH_BANDS = 32
_KMEANS_ITERATIONS = 8
# Counting n-grams takes about 40 bytes per character. Small slices let the allocator reuse that
# memory instead of requesting it from the operating system for each slice.
_SLICE_BYTES = 1 << 17
_PREDICTION_SCHEMA = (
    "struct<lang string, score double, rejected boolean, length_band int>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: IDF weights (`rarity`), centroids indexed by feature, language and cluster,
    and baseline scores (`usual_scores`) indexed by language and length band."""

    languages: tuple[str, ...]
    rarity: np.ndarray
    centroids: np.ndarray
    usual_scores: np.ndarray

    def identify(self, text: Column, tolerance: float = TOLERANCE) -> Column:
        """Return a struct with the full text's predicted `lang`, `score` and `rejected` flag.

        The score is the cosine similarity to the nearest centroid, from 0 to 1, with ties broken by
        language name. Short texts are further from every centroid, so a text is rejected when it
        scores below `tolerance` times the mean training score for its language and `length_band`.
        A rejected text still gets its predicted `lang`.

        A text that is null or has no letters is `und` with score 0, and rejected. A model with no
        languages predicts `und` for every text and rejects only those without letters.
        """
        predict_udf = make_text_udf(
            partial(self._verdicts, tolerance), _PREDICTION_SCHEMA, _SLICE_BYTES
        )
        return predict_udf(text.cast("string"))

    def _verdicts(self, tolerance: float, texts: pa.Array) -> pa.Array:
        ngrams = _Grams.of(texts)
        band = np.log2(np.maximum(ngrams.letters, 1)).astype(np.int32)
        rejected = ngrams.letters == 0
        lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            cosines = ngrams.unit_vectors(self.rarity).cosines(
                self.centroids.reshape(_FEATURES, -1)
            )
            best_idx = cosines.argmax(1) // self.centroids.shape[2]
            score = np.minimum(cosines.max(1), 1.0, dtype=np.float64)
            lang_idx = np.where(rejected, lang_idx, best_idx)
            rejected |= score < tolerance * self.usual_scores[best_idx, band]
        lang = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        names = ["lang", "score", "rejected", "length_band"]
        return pa.StructArray.from_arrays([lang, score, rejected, band], names)


def fit_language_identifier(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    clusters: int = 4,
    sample_rows: int = 1_000,
    sample_bytes: int = 4 << 20,
    calibrate: bool = True,
) -> LanguageIdentifier:
    """Fit a model on the rows that have a label and a text with at least one letter.

    Document frequencies and baseline scores use all those rows, including duplicates. Each
    language's centroids are fitted on at most `sample_rows` distinct texts, and sampling stops once
    it reaches `sample_bytes`. The model takes 256 KB per centroid regardless of corpus size. More
    than `MAX_LANGUAGES` labels raise `ValueError`. Empty input gives a model with no languages.

    If `calibrate` is false, computing the baseline scores is left to the caller, and the model
    rejects only texts without letters.
    """
    labelled = docs.select(
        quoted(label_column).cast("string").alias("stratum"),
        as_text_column(text_column),
    ).filter(_is_training_example(F.col("stratum"), F.col("text")))
    if docs.select(quoted(label_column)).dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values.")
    idf = _inverse_document_frequencies(labelled)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        slices = slice_text_batches(sample.sort_by("draw").to_batches(), _SLICE_BYTES)
        vectors = _Vectors.joined(
            [_Grams.of(batch["text"]).unit_vectors(idf) for batch in slices]
        )
        flat_centroids = _spherical_k_means(vectors, clusters).ravel()
        return pa.table(
            {
                "lang": sample["stratum"][:1],
                "found": to_lists(flat_centroids, [0, len(flat_centroids)]),
            }
        )

    candidates = labelled.select("stratum", *sampling_columns())
    sample = sample_texts(labelled, candidates, sample_rows, sample_bytes).groupBy(
        "stratum"
    )
    fitted = sample.applyInArrow(
        fit_centroids, "lang string, found array<float>"
    ).toArrow()
    fitted = fitted.sort_by("lang")
    centroids = fitted["found"].combine_chunks().flatten().to_numpy()
    model = LanguageIdentifier(
        tuple(fitted["lang"].to_pylist()),
        idf,
        centroids.reshape(len(fitted), _FEATURES, clusters).swapaxes(0, 1).copy(),
        np.zeros((len(fitted), _LENGTH_BANDS)),
    )
    if not calibrate:
        return model
    predictions = labelled.select(
        model.identify(F.col("text")).alias("verdict")
    ).select("verdict.*")
    return replace(model, usual_scores=_baseline_scores(predictions, model))


def identify_languages(
    docs: DataFrame,
    train_filter: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Train on the rows that match `train_filter`, and predict the language of every row.

    Returns each row's id with `lang`, `score` and `rejected` from `LanguageIdentifier.identify`.
    Duplicate rows and null ids each get an output row. Each text is scored only once: the scores
    are materialized without the texts and reused for both the baseline scores and the result.
    """
    model = fit_language_identifier(
        docs.filter(train_filter), text_column, label_column, calibrate=False
    )
    text = quoted(text_column).cast("string")
    scored = docs.select(
        quoted(id_column).alias("id"),
        (train_filter & _is_training_example(quoted(label_column), text)).alias(
            "learned"
        ),
        model.identify(text).alias("verdict"),
    )
    predictions = materialize(scored.select("id", "learned", "verdict.*"))

    baseline_scores = _baseline_scores(predictions.filter("learned"), model)
    baseline_map = F.map_from_arrays(
        F.lit(list(model.languages)), F.lit(list(baseline_scores))
    )
    baseline = baseline_map.cast("map<string, array<double>>")[F.col("lang")][
        F.col("length_band")
    ]
    rejected = F.col("rejected") | is_true(F.col("score") < tolerance * baseline)
    return predictions.select(
        F.col("id").alias(id_column), "lang", "score", rejected.alias("rejected")
    )


def _is_training_example(label: Column, text: Column) -> Column:
    return label.isNotNull() & text.rlike(r"\p{L}")


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count documents per feature. The extra last element holds the total document count."""
        doc_freqs = np.zeros(_FEATURES + 1, np.int64)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            doc_freqs[:-1] += np.bincount(
                _Grams.of(batch["text"]).features, minlength=_FEATURES
            )
            doc_freqs[-1] += len(batch)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _baseline_scores(predictions: DataFrame, model: LanguageIdentifier) -> np.ndarray:
    """Return the mean score per language and length band.

    Missing bands are interpolated, and bands below the shortest observed one are 0.
    """
    means = (
        predictions.groupBy("lang", "length_band")
        .agg(F.round(F.avg("score"), 6))
        .collect()
    )
    baselines = np.zeros_like(model.usual_scores)
    for row, language in zip(baselines, model.languages):
        observed = sorted(
            (band, mean) for lang, band, mean in means if lang == language
        )
        if observed:
            row[:] = np.interp(np.arange(_LENGTH_BANDS), *zip(*observed), left=0)
    return baselines


@dataclass(frozen=True)
class _Vectors:
    """Sparse unit vectors, stored contiguously in flat arrays."""

    features: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Vectors"]) -> "_Vectors":
        """Concatenate the vectors of all parts, in order."""
        return cls(
            *map(
                np.concatenate, zip(*((p.features, p.weights, p.sizes) for p in parts))
            )
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, one row per vector. `centroids` has one row per feature."""
        slices = (
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(self.sizes).tolist())
        )
        return np.array(
            [self.weights[s] @ centroids.take(self.features[s], 0) for s in slices]
        )


@dataclass(frozen=True)
class _Grams:
    """Hashed n-gram counts per text, after lower-casing and replacing non-letters with spaces."""

    features: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Grams":
        """Count the n-grams of one slice of texts."""
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        padded = [f" {text.decode(errors='replace').lower()} " for text in encoded]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        is_letter = _IS_LETTER.take(code_points)
        offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        code_points = np.maximum(code_points * is_letter, ord(" "))[keep_mask]

        distinct_keys, counts = count_distinct(
            _ngram_keys(code_points, list_sums(keep_mask, offsets))
        )
        key_offsets = np.searchsorted(distinct_keys, _base_keys(len(texts)))
        features = (distinct_keys[: key_offsets[-1]] & (_FEATURES - 1)).astype(np.intp)
        return cls(
            features,
            counts[: key_offsets[-1]],
            np.diff(key_offsets),
            list_sums(is_letter, offsets),
        )

    def unit_vectors(self, idf: np.ndarray) -> _Vectors:
        """Return the L2-normalized TF-IDF vectors of the texts."""
        weights = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(
            list_sums(np.square(weights), lengths_to_offsets(self.sizes)),
            dtype=np.float32,
        )
        return _Vectors(
            self.features, weights / np.repeat(norms, self.sizes), self.sizes
        )


def _base_keys(n_texts: int) -> np.ndarray:
    """Return the key of feature 0 for each text, followed by a sentinel key."""
    return np.arange(n_texts + 1, dtype=np.uint32) << _FEATURE_BITS


def _ngram_keys(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one key per n-gram for texts of the given `lengths`. Keys sort by text, then feature.

    An n-gram that runs past the end of its text gets the sentinel base key, so it sorts last.
    """
    base_keys = _base_keys(len(lengths))
    ends = np.cumsum(lengths)
    text_keys = np.repeat(base_keys[:-1], lengths)
    keys, hashes = [], code_points * _MULTIPLIER
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        hashes = hashes[:-1]
        hashes ^= hashes >> 15
        hashes += code_points[length - 1 :]
        hashes *= _MULTIPLIER
        text_keys[np.maximum(ends - length + 1, 0)] = base_keys[-1]
        if length in _NGRAM_LENGTHS:
            keys.append(hashes >> 32 - _FEATURE_BITS | text_keys[: len(hashes)])
    return np.concatenate(keys)


def _spherical_k_means(vectors: _Vectors, clusters: int) -> np.ndarray:
    """Fit unit-length centroids. An empty cluster gets a zero centroid, so it stays empty."""
    assignments = np.arange(len(vectors.sizes)) % clusters
    vector_idx = parent_indices(vectors.sizes)
    for _ in range(_KMEANS_ITERATIONS):
        flat_idx = vectors.features * clusters + assignments[vector_idx]
        sums = np.bincount(flat_idx, vectors.weights, _FEATURES * clusters).reshape(
            -1, clusters
        )
        norms = np.linalg.norm(sums, axis=0)
        centroids = (sums / np.where(norms > 0, norms, 1)).astype(np.float32)
        previous = assignments
        assignments = vectors.cosines(centroids).argmax(1)
        if np.array_equal(previous, assignments):
            break
    return centroids
