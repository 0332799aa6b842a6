import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dataproof.llm import jobs, sharding
from dataproof.llm.sharding import (
    swap_index,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import get_final_plan, collect_sorted_rows


def shuffle_docs(docs, num_shards, **options):
    return shuffle_into_shards(
        docs, num_shards, F.octet_length("text"), bucket_bytes=9_000, **options
    )


def test_permutation_matches_reference_fisher_yates(spark):
    count = (F.col("id") * F.col("id") + 1).cast("int")
    seed = F.col("id")
    swaps_col = F.transform(
        F.sequence(F.lit(0), count - 1), lambda step: swap_index(step, seed)
    )
    for swap_indices, positions in (
        spark.range(70).select(swaps_col, fisher_yates(count, seed)).collect()
    ):
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert [positions[item] for item in items] == list(range(len(swap_indices)))


def test_all_permutations_are_equally_likely(spark):
    permutation_counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")))
        .count()
        .collect()
    )
    assert len(permutation_counts) == 24 and all(
        880 < count < 1_120 for _, count in permutation_counts
    )


@pytest.mark.parametrize("count, shards", [(600, 7), (0, 24)])
def test_rows_get_unique_contiguous_slots(spark, tmp_path, monkeypatch, count, shards):
    monkeypatch.setattr(sharding, "_BUCKETS_PER_STRETCH", 8)
    rows = [(max(i, 200), "A third of these are one row.") for i in range(count)]
    docs = documents(spark, rows + make_edge_case_rows())
    stored = write_shards(
        shuffle_docs(docs.withColumn("Slot", F.lit("old")), shards), f"{tmp_path}/t"
    )
    assert collect_sorted_rows(stored.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )
    assignments = collect_sorted_rows(stored.select("shard", "slot"))
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(shards)) <= 1


def test_order_depends_on_seed_not_partitioning(spark):
    rows = [(doc_id, "text") for doc_id in range(500)]

    def get_order(partitions, seed):
        sharded = shuffle_docs(
            documents(spark, rows, partitions=partitions), 1, seed=seed
        )
        assert abs(sharded.corr("doc_id", "slot")) < 0.15
        return collect_sorted_rows(sharded.select("doc_id", "slot"))

    assert get_order(2, 0) == get_order(5, 0) != get_order(5, 1)


def test_plan_has_no_python_udfs_or_permutation_broadcast(spark):
    plan = get_final_plan(shuffle_docs(documents(spark, [(1, "a"), (2, "b")]), 2))
    assert (
        not re.search("Python|Pandas|Arrow", plan) and "SortMergeJoin [bucket" in plan
    )


def test_empty_table(spark, empty_dir):
    assert jobs.shuffled_shards(spark, empty_dir).collect() == []
