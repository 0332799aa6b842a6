"""A weakly supervised text quality classifier (Dawid and Skene, 1979; Ratner et al., 2016).

Heuristic labelling functions vote on every text. Expectation-maximisation estimates their accuracy
from their agreement and converts each text's votes into the probability that it is good. These soft
labels train a linear model on hashed features, which also covers texts where the heuristics abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.llm.support.arrays import (
    from_lists,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from dataproof.llm.support.sampling import sampling_columns, sample_texts
from dataproof.llm.support.scratch import scratch_tables
from dataproof.llm.support.tasks import make_text_udf, as_text_column
from dataproof.llm.text_signals import NUM_FEATURES, TextSignals

GOOD, ABSTAIN, BAD = 1, 0, -1

# Only counts per vote pattern are collected to the driver: at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12

_EM_STEPS = 200
_INITIAL_ACCURACY = 0.8
_TRAINING_STEPS = 1_000
_BATCH_SIZE = 32
_LEARNING_RATE = 0.3


class Labeller(NamedTuple):
    """A labelling function on one `TextSignals` measure that abstains between its two thresholds."""

    measure: str
    good_up_to: float
    bad_from: float
    min_words: int

    def votes(self, signals: TextSignals) -> np.ndarray:
        """Return GOOD, BAD or ABSTAIN for each text."""
        values = signals.measures[self.measure]
        too_short = signals.word_counts < self.min_words
        conditions = [too_short, values >= self.bad_from, values <= self.good_up_to]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


LABELLERS = (
    Labeller("symbols", 0.01, 0.06, min_words=2),
    Labeller("signs", 0.06, 0.11, min_words=20),
    Labeller("capitals", 0.10, 0.50, min_words=5),
    Labeller("ragged_words", 0.10, 0.30, min_words=4),
    Labeller("doubled_words", 0.05, 0.30, min_words=5),
    Labeller("echoed_words", 0.10, 0.35, min_words=5),
    Labeller("commonest_word", 0.15, 0.30, min_words=20),
    Labeller("narrow_vocabulary", 0.15, 0.28, min_words=10),
    Labeller("repeated_phrases", 0.20, 0.50, min_words=10),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model from the distinct vote patterns and the number of texts with each.

        A pseudo-count of one vote at the initial accuracy keeps estimates strictly between 0 and 1.
        Initially labelling texts with two or more BAD votes as bad breaks the class symmetry.
        """

        def estimate_accuracy(label: int, weights: np.ndarray) -> np.ndarray:
            correct = weights @ (votes == label)
            total = weights @ (votes != ABSTAIN)
            return (correct + _INITIAL_ACCURACY) / (total + 1)

        p_good = 1 - np.minimum((votes == BAD).sum(1) / 2, 1)
        for _ in range(_EM_STEPS):
            prior = (counts @ p_good + 1) / (counts.sum() + 2)
            model = cls(
                prior,
                estimate_accuracy(GOOD, counts * p_good),
                estimate_accuracy(BAD, counts * (1 - p_good)),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
                break
        return model

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds and each labeller's BAD, ABSTAIN and GOOD log-likelihood ratios."""
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        ratios = [
            (1 - acc_good) / acc_bad,
            np.ones_like(acc_good),
            acc_good / (1 - acc_bad),
        ]
        return np.log(self.good_share / (1 - self.good_share)), np.log(
            np.column_stack(ratios)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        prior, log_ratios = self.evidence()
        return _sigmoid(
            prior + log_ratios[np.arange(len(log_ratios)), votes - BAD].sum(1)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression on hashed features, with the label model that produced its labels."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        return make_text_udf(self._scores, "double")(text.cast("string"))

    def _scores(self, texts: pa.Array) -> pa.Array:
        signals = TextSignals(texts)
        features, values, offsets = signals.features()
        scores = _sigmoid(list_sums(self.weights[features] * values, offsets))
        return pa.array(np.where(signals.word_counts > 0, scores, 0.0))


def fit_quality_classifier(
    docs: DataFrame,
    text_column: str = "text",
    labellers: Sequence[Labeller] = LABELLERS,
    sample_rows: int = 5_000,
    sample_bytes: int = 16 << 20,
) -> QualityClassifier:
    """Train a quality classifier on the unlabelled texts in `docs`.

    The label model is fitted on the votes for all rows, including duplicates. The classifier is
    fitted on a sample of distinct texts, stratified into likely good and likely bad. Sampling stops
    for each stratum once it reaches `sample_rows` texts or `sample_bytes` bytes.

    Null and blank texts are ignored. If no other texts exist, or the input is empty, every text
    that contains words scores 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give between 1 and {MAX_LABELLERS} labellers.")
    texts_df = docs.select(as_text_column(text_column)).filter(
        F.col("text").rlike(r"\S")
    )
    votes_col = make_text_udf(partial(_compute_votes, labellers), "array<byte>")("text")
    with scratch_tables(docs) as stage:
        votes_df = stage(
            texts_df.select(*sampling_columns(), votes_col.alias("ballot"))
        )
        pattern_counts = sorted(votes_df.groupBy("ballot").count().collect())
        patterns = np.array([votes for votes, _ in pattern_counts], np.int64).reshape(
            -1, len(labellers)
        )
        label_model = LabelModel.fit(
            patterns, np.array([count for _, count in pattern_counts])
        )

        labelled_df = votes_df.select(
            "draw", "bytes", _posterior(label_model).alias("label")
        )
        candidates_df = labelled_df.withColumn("stratum", F.col("label") >= 0.5)
        sample_df = sample_texts(texts_df, candidates_df, sample_rows, sample_bytes)
        vector = make_text_udf(
            _feature_vectors, "struct<features array<int>, values array<float>>"
        )("text")
        train_df = sample_df.select("draw", "label", vector.alias("x")).select(
            "draw", "label", "x.*"
        )
        coefficients = (
            train_df.groupBy()
            .applyInArrow(_train, "feature long, weight float")
            .toArrow()
        )
    weights = np.zeros(NUM_FEATURES, np.float32)
    weights[coefficients["feature"].to_numpy()] = coefficients["weight"].to_numpy()
    return QualityClassifier(label_model, weights)


def _compute_votes(labellers: Sequence[Labeller], texts: pa.Array) -> pa.Array:
    signals = TextSignals(texts)
    votes = np.column_stack([labeller.votes(signals) for labeller in labellers])
    return to_lists(
        votes.astype(np.int8).ravel(), np.arange(len(texts) + 1) * len(labellers)
    )


def _posterior(model: LabelModel) -> Column:
    prior, log_ratios = model.evidence()
    terms = (
        F.lit(row)[F.col("ballot")[n] - BAD]
        for n, row in enumerate(log_ratios.tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(prior)))))


def _feature_vectors(texts: pa.Array) -> pa.Array:
    features, values, offsets = TextSignals(texts).features()
    lists = [
        to_lists(part, offsets) for part in (features.astype("i4"), values.astype("f4"))
    ]
    return pa.StructArray.from_arrays(lists, ["features", "values"])


def _train(examples: pa.Table) -> pa.Table:
    """Minimise cross-entropy against the soft labels with AdaGrad, in a deterministic batch order."""
    order = np.argsort(examples["draw"].to_numpy())
    features, offsets = from_lists(examples["features"])
    values = from_lists(examples["values"])[0]
    labels = examples["label"].to_numpy()
    weights = np.zeros(NUM_FEATURES)
    grad_sq_sum = np.ones(NUM_FEATURES)
    grads = np.zeros(NUM_FEATURES)
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS):
        rows = rng.choice(order, _BATCH_SIZE)
        sizes = offsets[rows + 1] - offsets[rows]
        positions = concat_ranges(offsets[rows], sizes)
        feature_ids = features[positions]
        batch_values = values[positions]
        errors = (
            _sigmoid(
                list_sums(
                    weights[feature_ids] * batch_values, lengths_to_offsets(sizes)
                )
            )
            - labels[rows]
        )
        np.add.at(grads, feature_ids, batch_values * np.repeat(errors, sizes))
        grad_sq_sum[feature_ids] += np.square(grads[feature_ids])
        weights[feature_ids] -= (
            _LEARNING_RATE * grads[feature_ids] / np.sqrt(grad_sq_sum[feature_ids])
        )
        grads[feature_ids] = 0
    nonzero_idx = np.flatnonzero(weights)
    return pa.table(
        {"feature": nonzero_idx, "weight": weights[nonzero_idx].astype(np.float32)}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
