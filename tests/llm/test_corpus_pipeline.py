import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dataproof.llm.support.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.support import arrow_table, collect_sorted_rows, write_tables

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LEAKED_TEXT = generate_prose(900, 15)
CLEAN_ROWS = [
    (doc_id, generate_prose(doc_id + 50, 40 + doc_id), "one") for doc_id in range(60)
]
# Synthetic flawed documents, keyed by the stage expected to filter them out.
FLAWED_ROWS_BY_STAGE = {
    "quality_classifier": [
        (100, generate_prose(100, 50).replace(" ", "#%# "), "one"),
        (101, "spam " * 80, "one"),
    ],
    "language_id": [
        (
            102,
            generate_prose(102, 80, ("λο", "γος", "πα", "θη", "μα", "κι", "ρω")),
            None,
        )
    ],
    "jaccard_join": [
        (103, CLEAN_ROWS[5][1], None),
        (104, f"{CLEAN_ROWS[50][1]} Kato.", "one"),
    ],
    "decontamination": [(105, f"{generate_prose(105, 48)} {LEAKED_TEXT}", "one")],
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = arrow_table("item_id long, text string", [(1, LEAKED_TEXT)])
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_its_flawed_rows_and_keeps_clean_rows(spark, folder):
    flawed_rows = [row for rows in FLAWED_ROWS_BY_STAGE.values() for row in rows]
    docs_df = documents(
        spark,
        CLEAN_ROWS + flawed_rows + [(*row, "one") for row in make_edge_case_rows()],
        LABELLED_SCHEMA,
    )
    expected_ids = {row[0] for row in CLEAN_ROWS + flawed_rows}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes and set(
            collect_sorted_rows(filtered_df)
        ) <= set(collect_sorted_rows(docs_df))
        expected_ids -= {row[0] for row in FLAWED_ROWS_BY_STAGE[name]}
        assert {
            row.doc_id
            for row in filtered_df.filter("doc_id between 0 and 999").collect()
        } == expected_ids
        docs_df = filtered_df
    assert docs_df.filter("text is null or text = ''").isEmpty()
    assert docs_df.filter("doc_id = 1006").count() == 1
    first_chunks_df = pack_stage(spark, docs_df, folder).filter("start = 0")
    assert collect_sorted_rows(first_chunks_df.select("doc_id")) == collect_sorted_rows(
        docs_df.select("doc_id")
    )


@pytest.mark.parametrize(
    "rows",
    [CLEAN_ROWS + FLAWED_ROWS_BY_STAGE["jaccard_join"], []],
    ids=["copies", "empty"],
)
def test_run_packs_documents_that_pass_filters(spark, folder, rows):
    chunks_df = corpus_pipeline.run(spark, write_tables(folder, documents=rows))
    assert {chunk.doc_id for chunk in chunks_df.collect()} == {
        row[0] for row in rows if row in CLEAN_ROWS
    }
