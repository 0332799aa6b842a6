"""Tests for lineage jobs on deeper and more complex graphs than those in the sample tables."""

from random import Random

import pytest

from dataproof.operators.graphs.components import connected_components
from dataproof.operators.graphs.paths import count_reachable_by_hops
from dataproof.plans.lineage import jobs
from tests.support import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def tangled_dir(spark, tmp_path_factory):
    """Write a graph with a long chain, shortcut edges and cycles linked by non-cycle assets."""
    rng = Random(5)
    parents = {f"chain{n:02}": [f"chain{n - 1:02}"] for n in range(40)}
    parents["chain30"].append("chain03")
    parents |= {
        "a1": ["a2", "chain02"],
        "a2": ["a1"],
        "bridge": ["a2"],
        "after": ["z2", "chain05"],
    }
    parents |= {
        "m1": ["m3", "bridge"],
        "m2": ["m1"],
        "m3": ["m2", "m1"],
        "0bridge": ["m2"],
    }
    parents |= {"z1": ["z2", "0bridge"], "z2": ["z1"], "alone": ["alone"]}
    parents |= {f"ring{n}": [f"ring{(n + 1) % 9}"] for n in range(9)}
    parents |= {
        f"web{n}": [f"web{rng.randrange(30)}" for _ in range(n % 3)] for n in range(30)
    }
    parents |= {f"twin{n}": ["chain10", "m2"][: n % 2 + 1] for n in range(20)}
    failing_assets = [
        "chain00",
        "chain20",
        "m1",
        "m2",
        "m3",
        "ring4",
        "web1",
        "web2",
        "web7",
    ]
    return write_tables(
        tmp_path_factory.mktemp("tangled"),
        assets=[
            {"asset_key": key, "parents": parent_keys}
            for key, parent_keys in parents.items()
        ],
        asset_events=[],
        check_history=[
            (
                index,
                key,
                "valid",
                None,
                "ERROR",
                False,
                1,
                1,
                at("2024-01-01"),
                at("2024-01-01"),
            )
            for index, key in enumerate(failing_assets)
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.downstream_impact,
        jobs.blocked_assets,
        jobs.stale_root_causes,
        jobs.lineage_levels,
    ],
)
def test_lineage_job_matches_sql_on_deep_cyclic_graph(
    spark, tangled_dir, side_by_side, request, job
):
    side_by_side(
        request,
        lambda job: assert_matches_sql(job(spark, tangled_dir), job, tangled_dir),
    )


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = table(spark, "id long, other long", [(n, n + 3) for n in range(600)])
    labels = collect_sorted_rows(connected_components(edges_df))
    assert len(labels) == 603
    assert len({label for _, label in labels}) == 3
    assert all(node % 3 == label % 3 for node, label in labels)


def test_descendant_counts_are_exact_without_a_row_per_pair(spark):
    rng, width, depth = Random(6), 300, 8
    edges = [
        (child - child % width - width + offset, child)
        for child in range(width, width * depth)
        for offset in rng.sample(range(width), 4)
    ]
    descendants = {}
    for parent, child in reversed(edges):
        descendants.setdefault(parent, set()).update(
            descendants.get(child, ()), [child]
        )
    hop_counts_df = count_reachable_by_hops(
        table(spark, "parent long, child long", edges)
    )
    counts = dict(hop_counts_df.groupBy("node").sum("reached").collect())
    assert counts == {node: len(nodes) for node, nodes in descendants.items()}
    assert hop_counts_df.count() * 50 < sum(counts.values())
