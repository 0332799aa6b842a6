import subprocess
import sys
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from dataproof.llm import jobs
from dataproof.llm.language_id import (
    MAX_LANGUAGES,
    _Grams,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.support import evaluate, collect_sorted_rows, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LATIN = ("sch", "ung", "ei", "ber", "keit", "au", "pf")
CYRILLIC = ("жи", "ло", "да", "ние", "ств", "пр", "ов")
GREEK = ("λο", "γος", "πα", "θη", "μα")


@pytest.fixture(scope="module")
def labelled_rows():
    """Return training rows for two languages, the second of which uses two scripts."""
    rows = [(n, generate_prose(n, 5 + 3 * n), "one") for n in range(40)]
    rows += [
        (n, generate_prose(n, 5 + 3 * n, LATIN if n % 3 else CYRILLIC), "two")
        for n in range(40)
    ]
    return (
        rows
        + [(*row, "one") for row in make_edge_case_rows()]
        + [(99, generate_prose(99, 50, GREEK), None)]
    )


@pytest.fixture(scope="module")
def model(spark, labelled_rows):
    return fit_language_identifier(
        documents(spark, labelled_rows, LABELLED_SCHEMA), sample_rows=30
    )


def verdicts(spark, model, texts):
    rows = [(text,) for text in texts]
    return evaluate(spark, "text string", rows, model.identify(F.col("text")))


def plain_gram_counts(text):
    """Return sorted (feature, count) pairs for a text, hashing one n-gram at a time."""
    words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
    padded_text = " " + "".join(f"{word} " for word in words)
    counts = Counter()
    for length in (2, 3, 4):
        for start in range(len(padded_text) - length + 1):
            ngram_hash = 0
            for character in padded_text[start : start + length]:
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 15) + ord(character))
                    * 2654435761
                    % 2**32
                )
            counts[ngram_hash >> 16] += 1
    return sorted(counts.items())


@pytest.mark.parametrize(
    "texts",
    [
        [None],
        ["a"],
        ["", "", "a", None, "!", "ab", ""],
        [
            generate_prose(1, 200),
            " 12 + 3 ",
            "a\0b \U00010400\U0010ffff",
            generate_prose(1, 200),
        ],
        ["İSTANBUL ΣΊΣΥΦΟΣ,", "漢字 🙂"],
    ],
)
def test_batched_ngrams_match_per_text_reference(texts):
    ngrams = _Grams.of(pa.array(texts, pa.string()))
    expected = [*map(plain_gram_counts, texts)]
    assert list(ngrams.sizes) == [len(counts) for counts in expected]
    assert list(zip(ngrams.features, ngrams.counts)) == sum(expected, [])
    assert list(ngrams.letters) == [
        sum(map(str.isalpha, (text or "").lower())) for text in texts
    ]


def test_scoring_large_batch_uses_bounded_memory(model, monkeypatch):
    functions = []
    monkeypatch.setattr(
        F, "arrow_udf", lambda function, _: functions.append(function) or F.length
    )
    model.identify(F.col("text"))
    (predict,), texts = functions, pa.array([generate_prose(1, 500)] * 1_000)
    tracemalloc.start()
    predictions = predict(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(predictions) == len(texts) and peak < 20 << 20


def test_ngram_counting_runs_without_package_installed_on_worker():
    worker_script = (
        "import pickle, sys, pyarrow; sys.modules['dataproof'] = None; "
        "pickle.load(sys.stdin.buffer)(pyarrow.array(['Some text']))"
    )
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(_Grams.of),
        check=True,
    )


def test_language_gets_one_centroid_per_script(spark, model, labelled_rows):
    texts = [
        generate_prose(500, 80),
        generate_prose(501, 80, LATIN),
        generate_prose(502, 80, CYRILLIC).upper(),
    ]
    predictions = verdicts(spark, model, texts)
    assert [prediction["lang"] for prediction in predictions] == ["one", "two", "two"]
    assert not any(prediction["rejected"] for prediction in predictions)
    assert all(0.8 < prediction["score"] <= 1 for prediction in predictions[1:])
    single_centroid_model = fit_language_identifier(
        documents(spark, labelled_rows, LABELLED_SCHEMA), clusters=1
    )
    assert verdicts(spark, single_centroid_model, texts)[2]["score"] < 0.6


def test_prediction_uses_full_text(spark, model):
    (prediction,) = verdicts(
        spark, model, [f"{generate_prose(1, 300, LATIN)} {generate_prose(2, 300_000)}"]
    )
    assert prediction["lang"] == "one"


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, model):
    unknown, *non_alphabetic = verdicts(
        spark, model, [generate_prose(7, 80, GREEK), None, "", "12 + 3 🙂"]
    )
    assert unknown["rejected"] and unknown["lang"] in model.languages
    assert {(p["lang"], p["score"], p["rejected"]) for p in non_alphabetic} == {
        ("und", 0.0, True)
    }


def test_partitioning_does_not_change_the_model(spark, model, labelled_rows):
    refitted = fit_language_identifier(
        documents(spark, labelled_rows[::-1], LABELLED_SCHEMA, 5), sample_rows=30
    )
    assert np.array_equal(refitted.centroids, model.centroids)
    assert np.array_equal(refitted.usual_scores, model.usual_scores)


def test_no_labels_predicts_und_and_too_many_labels_raises(spark):
    (prediction,) = verdicts(
        spark,
        fit_language_identifier(documents(spark, [], LABELLED_SCHEMA)),
        ["Some text"],
    )
    assert (prediction["lang"], prediction["rejected"]) == ("und", False)
    with pytest.raises(ValueError):
        rows = [(n, "text", str(n)) for n in range(MAX_LANGUAGES + 1)]
        fit_language_identifier(documents(spark, rows, LABELLED_SCHEMA))


@pytest.mark.parametrize(
    "learn_from, tolerance", [("doc_id % 4 != 3", 0.99), ("false", 0.3)]
)
def test_predictions_from_stored_scores_match_calibrated_model(
    spark, labelled_rows, learn_from, tolerance
):
    extra_rows = [
        (200, generate_prose(200, 60), "und"),
        (203, generate_prose(203, 60, GREEK), "one"),
        (204, "12", "two"),
    ]
    docs = documents(spark, labelled_rows + extra_rows, LABELLED_SCHEMA)
    learn_from = F.expr(learn_from)
    prediction = fit_language_identifier(docs.filter(learn_from)).identify(
        F.col("text"), tolerance
    )
    expected = docs.select(
        "doc_id", prediction["lang"], prediction["score"], prediction["rejected"]
    )
    actual = collect_sorted_rows(
        identify_languages(docs, learn_from, tolerance=tolerance)
    )
    assert actual == collect_sorted_rows(expected)
    rejection_flags = {rejected for _, _, score, rejected in actual if score > 0}
    assert rejection_flags == (
        set() if docs.filter(learn_from).isEmpty() else {False, True}
    )


def test_every_document_is_scored_once(spark, tmp_path, monkeypatch):
    scored_count = spark.sparkContext.accumulator(0)
    arrow_udf = F.arrow_udf

    def counting_udf(predict, return_type):
        def count_and_predict(texts: pa.Array) -> pa.Array:
            scored_count.add(len(texts))
            return predict(texts)

        return arrow_udf(count_and_predict, return_type)

    monkeypatch.setattr(F, "arrow_udf", counting_udf)
    rows = [(n, generate_prose(n, 30), "one") for n in range(40)]
    table(spark, LABELLED_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        len(jobs.document_languages(spark, str(tmp_path)).collect())
        == scored_count.value
        == 40
    )


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        jobs.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    accuracy, rejection_rate = predictions.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy >= 0.97 and rejection_rate <= 0.03
