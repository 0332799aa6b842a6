import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dataproof.llm import jobs
from dataproof.llm.language_model import score_texts
from tests.llm.corpora import documents, make_edge_case_rows, split_on_whitespace
from tests.support import assert_same_rows, collect_sorted_rows

END_TOKEN = None


def compute_reference_scores(rows, is_train, order, prior=16.0):
    def iter_ngrams(text):
        tokens = (END_TOKEN, *split_on_whitespace(text), END_TOKEN)
        for end in range(2, len(tokens) + 1):
            yield [tokens[end - size : end] for size in range(1, min(order, end) + 1)]

    counts = Counter(
        ngram
        for doc_id, text in rows
        if is_train(doc_id)
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    train_tokens = sum(unigram_counts)
    for doc_id, text in rows:
        num_tokens = num_known = 0
        base_score = score = 0.0
        for unigram, *higher_order_ngrams in iter_ngrams(text):
            prob = (counts[unigram] + 1) / (train_tokens + len(unigram_counts) + 1)
            num_tokens = num_tokens + 1
            num_known = num_known + (unigram in counts)
            base_score = base_score + math.log10(prob)
            for ngram in higher_order_ngrams:
                if context_count := counts[ngram[:-1]]:
                    weight = prior * context_count**0.7
                    prob = (counts[ngram] + weight * prob) / (context_count + weight)
            score += math.log10(prob)
        yield doc_id, is_train(
            doc_id
        ), num_tokens, num_known, train_tokens, base_score, score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_smoothing_formula(spark, order):
    rng = random.Random(order)
    words = ["a", "A", "b", "c", "d", "É", "é", *(f"rare{i}" for i in range(200))]
    weights = [100] * 7 + [1] * 200
    rows = [
        (n, " ".join(rng.choices(words, weights, k=rng.randint(0, 150))))
        for n in range(90)
    ]
    rows += make_edge_case_rows()
    scores = score_texts(
        documents(spark, rows), F.col("doc_id") % 3 != 0, order=order, block_bytes=4_000
    )
    expected = compute_reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order
    )
    assert_same_rows(collect_sorted_rows(scores), expected)


def test_text_probabilities_sum_to_one(spark):
    texts = [""]
    for text in texts:
        if text.count(" ") < 12:
            texts += [f"{text} a", f"{text} unseen"]
    rows = [(0, text) for text in ["", "", "a", "a a"] * 5] + [
        (1, text) for text in texts
    ]
    scores = score_texts(documents(spark, rows), F.col("doc_id") == 0, prior=2.0)
    total = scores.filter("doc_id = 1").agg(F.sum(F.pow(10.0, "score"))).first()[0]
    assert 0.9999 < total <= 1


def test_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert collect_sorted_rows(untrained_scores) == [
        (1, False, 3, 0, 0, 0.0, 0.0),
        (2, False, 1, 0, 0, 0.0, 0.0),
    ]
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []


def test_context_improves_held_out_likelihood(spark, large_dir):
    held_out = jobs.language_model_scores(spark, large_dir).filter("held_out")
    ngram_score, unigram_score = held_out.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert unigram_score < ngram_score < 0
