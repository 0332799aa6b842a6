import numpy as np
from pyspark.sql import functions as F

from dataproof.llm import jobs
from dataproof.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, fit_quality_classifier
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.support import evaluate


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text by applying one of three corruptions to prose."""
    corruptions = [
        lambda w: f"{w}~~^",
        lambda w: f"{w} {w} {w} {w}",
        lambda w: f"{w.upper()}?!?",
    ]
    return " ".join(map(corruptions[seed % 3], generate_prose(seed, 60).split()))


def score_texts(spark, classifier, texts):
    return evaluate(
        spark, "text string", [(t,) for t in texts], classifier.score(F.col("text"))
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, GOOD, BAD)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    votes = np.where(rng.random((60_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert abs(model.good_share - 0.7) < 0.02
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], accuracies, atol=0.02
    )
    is_good = true_labels[:, 0] == GOOD
    model_predictions = model.posterior(votes) > 0.5
    majority_predictions = votes.sum(1) >= 0
    assert (model_predictions == is_good).mean() > (
        majority_predictions == is_good
    ).mean()


def test_classifier_detects_low_quality_text_regardless_of_partitioning(spark):
    rows = [
        (n, generate_prose(n, 10 + n) if n % 5 else generate_low_quality_text(n))
        for n in range(200)
    ] + make_edge_case_rows()
    classifier = fit_quality_classifier(documents(spark, rows), sample_rows=100)
    assert (
        min(
            score_texts(
                spark, classifier, [generate_prose(n, 5 * n) for n in (1, 10, 50_000)]
            )
        )
        > 0.5
    )
    assert (
        max(
            score_texts(
                spark,
                classifier,
                [generate_low_quality_text(n) for n in range(300, 306)],
            )
        )
        < 0.5
    )
    assert score_texts(spark, classifier, [None, "", " \n"]) == [0.0, 0.0, 0.0]
    refitted = fit_quality_classifier(
        documents(spark, rows[::-1], partitions=5), sample_rows=100
    )
    assert np.array_equal(refitted.weights, classifier.weights)


def test_clean_corpus_is_fully_retained(spark):
    texts = [generate_prose(n, 1 + n) for n in range(100)]
    assert (
        min(
            score_texts(
                spark, fit_quality_classifier(documents(spark, enumerate(texts))), texts
            )
        )
        > 0.5
    )


def test_empty_training_set_yields_neutral_classifier(spark):
    assert score_texts(
        spark, fit_quality_classifier(documents(spark, [])), ["Some text.", None]
    ) == [0.5, 0.0]


def test_job_agrees_with_unseen_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = jobs.document_quality(spark, sample_dir).join(labels, "doc_id")
    retention_rates = dict(
        predictions.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05
