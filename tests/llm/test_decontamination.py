import random
import re

import pytest

from dataproof.llm import jobs
from dataproof.llm.decontamination import drop_contaminated, detect_contamination
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    table,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten"


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def find_overlaps_brute_force(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("window, part_bytes", [(10, 1 << 20), (4, 1 << 20), (10, 600)])
def test_detection_matches_brute_force(spark, window, part_bytes):
    rng = random.Random(5)

    def random_text(num_words):
        return " ".join(rng.choices(["a", "B", "c,", "É"], k=num_words))

    items = [(item_id, random_text(rng.randint(5, 24))) for item_id in range(30)]
    items += [
        (100, "école"),
        (101, None),
        (102, "?!"),
        (None, generate_prose(1, 12)),
        (9, generate_prose(1004, 24)),
    ]
    items += items[:2]
    rows = [
        (doc_id, random_text(rng.randint(0, 400))) for doc_id in range(80)
    ] + make_edge_case_rows()
    rows += [
        (200 + n, f"{text} and {text.upper()}")
        for n, (_, text) in enumerate(items)
        if text
    ]
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    docs_df = documents(spark, rows)
    result = detect_contamination(
        docs_df, benchmark_df, window=window, part_bytes=part_bytes
    )
    assert_same_rows(
        collect_sorted_rows(result.drop("spans")),
        find_overlaps_brute_force(rows, items, window),
    )


def test_spans_locate_matches_without_crossing_document_boundaries(spark):
    rows = [(1, f"Déjà vu: {PASSAGE}. The end"), (2, PASSAGE[:23]), (3, PASSAGE[24:])]
    rows += [(4, PASSAGE), (5, PASSAGE)]
    docs_df = table(spark, "doc_id long, text string", rows).coalesce(1)
    result = detect_contamination(
        docs_df, table(spark, ITEM_SCHEMA, [(1, PASSAGE)])
    ).collect()
    assert [[tuple(span) for span in row.spans] for row in result] == [
        [(2, 12, 11, 59)],
        [],
        [],
        [(0, 10, 0, 48)],
        [(0, 10, 0, 48)],
    ]


def test_handles_long_document_with_many_disjoint_matches(spark):
    docs_df = documents(spark, [(1, "needle hay " * 300_000)])
    result = detect_contamination(docs_df, table(spark, ITEM_SCHEMA, [(1, "Needle!")]))
    assert collect_sorted_rows(result.selectExpr("n_hit", "size(spans)")) == [
        (300_000, 300_000)
    ]


def test_preserves_clean_rows_without_shuffle(spark):
    docs_df = documents(spark, [(1, PASSAGE), *make_edge_case_rows()]).checkpoint()
    clean_df = drop_contaminated(docs_df, table(spark, ITEM_SCHEMA, [(1, PASSAGE)]))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.filter("not doc_id <=> 1")
    )
    assert (
        "Exchange" not in get_final_plan(clean_df)
        and get_final_plan(clean_df).count("EvalPython") == 1
    )


def test_empty_tables(spark):
    benchmark_df = table(spark, ITEM_SCHEMA, [(1, PASSAGE)])
    assert detect_contamination(documents(spark, []), benchmark_df).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, PASSAGE)]), benchmark_df.limit(0)
        ).count()
        == 1
    )


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, jobs.benchmark_contamination, sample_dir)
