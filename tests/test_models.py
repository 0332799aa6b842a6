"""Tests for language model calls and routing. All prompts and replies are synthetic."""

import json
import math
import sys
import time
import uuid
from dataclasses import replace
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dataproof.functions.replies import classify_reply
from dataproof.operators import incremental
from dataproof.operators.incremental import process_pending
from dataproof.operators.models.clients import (
    command_model,
    local_model,
    unreliable_echo,
)
from dataproof.operators.models.generation import Model, generate
from dataproof.operators.models.routing import ScoringWeights, route_requests
from dataproof.plans.common import CUTOFF
from dataproof.plans.models import jobs
from dataproof.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    list_data_files,
    get_final_plan,
    collect_sorted_rows,
    table,
    write_tables,
)


def make_prompts_df(spark, *prompts):
    return table(spark, "id long, prompt string", list(enumerate(prompts)))


def make_timed_model(log_dir, reply, seconds_per_call=0.0):
    def client(request):
        start_time = time.time()
        time.sleep(seconds_per_call)
        (log_dir / uuid.uuid4().hex).write_text(json.dumps([start_time, time.time()]))
        return reply

    return local_model(client)


def read_call_times(log_dir):
    return sorted(json.loads(path.read_text()) for path in log_dir.iterdir())


def test_retry_loop_is_consistent_with_classify_reply(spark):
    replies = [
        None,
        "",
        "\n",
        " ",
        "ok\n\n",
        "TypeError: x",
        "ERROR: x",
        "a\nERROR: x",
        "a ERROR:",
    ]
    requests_df = table(
        spark, "prompt string, reply string", [("", reply) for reply in replies]
    )
    responses_df = generate(
        requests_df, local_model(lambda request: request.context["reply"])
    )
    outcomes_df = responses_df.select(
        classify_reply(F.col("reply")), "attempts", "status"
    ).distinct()
    assert collect_sorted_rows(outcomes_df) == [
        ("accepted", 1, "generated"),
        ("failed", 1, "failed"),
        ("retry", 3, "failed"),
    ]


def test_model_is_rate_limited_by_default():
    model = Model(connect=lambda: str)
    assert (model.seconds_between_attempts, model.seconds_between_requests) == (2, 1)


def test_delays_apply_between_attempts_and_between_requests(spark, tmp_path):
    delay_config = {"seconds_between_attempts": 0.3, "seconds_between_requests": 0.1}
    model = replace(
        make_timed_model(tmp_path, "Error: busy"),
        max_concurrent_calls=1,
        **delay_config,
    )
    generate(make_prompts_df(spark, "a", None, "b"), model).collect()
    delays = [
        current[0] - previous[1]
        for previous, current in pairwise(read_call_times(tmp_path))
    ]
    assert len(delays) == 5
    assert all(
        delay >= min_delay
        for delay, min_delay in zip(delays, [0.3, 0.3, 0.1, 0.3, 0.3])
    )


def test_generate_respects_max_concurrent_calls(spark, tmp_path):
    model = replace(
        make_timed_model(tmp_path, "ok", seconds_per_call=0.1), max_concurrent_calls=2
    )
    generate(make_prompts_df(spark, *"abcdefghijkl"), model).collect()
    calls = read_call_times(tmp_path)
    assert max(sum(start <= now < end for start, end in calls) for now, _ in calls) <= 2


def test_command_model_passes_prompt_on_stdin_and_handles_failure(spark):
    command = [sys.executable, "-c", "print(10 // int(input()))"]
    model = command_model(
        command, seconds_between_attempts=0, seconds_between_requests=0
    )
    responses_df = generate(make_prompts_df(spark, "2", "0"), model).select(
        "id", "attempts", "response"
    )
    assert collect_sorted_rows(responses_df) == [(0, 1, "5"), (1, 3, None)]


def test_interrupted_run_keeps_committed_batches(spark, tmp_path):
    batch_sizes = []

    def process_batch(batch_df):
        if len(batch_sizes) == 3:
            batch_sizes.append(0)
            raise InterruptedError
        batch_sizes.append(batch_df.count())
        return batch_df.withColumn("twice", F.col("id") * 2)

    def run_job():
        path = f"{tmp_path}/out"
        return process_pending(
            spark.range(40), ["id"], process_batch, path, rows_per_commit=10
        )

    with pytest.raises(InterruptedError):
        run_job()
    committed_count = spark.read.parquet(f"{tmp_path}/out").count()
    assert collect_sorted_rows(run_job()) == [
        (number, 2 * number) for number in range(40)
    ]
    assert 0 < committed_count < 40 and sum(batch_sizes[5:]) == 40 - committed_count


def test_batch_generate_resumes_after_connection_failure(spark, awkward_dir, tmp_path):
    def connect_until_first_commit():
        if (tmp_path / "replies/_SUCCESS").exists():
            raise ConnectionError("the model went away")
        return unreliable_echo

    model = replace(local_model(unreliable_echo), requests_per_commit=50)
    failing_model = replace(
        model, connect=connect_until_first_commit, max_concurrent_calls=1
    )
    with pytest.raises(Exception, match="the model went away"):
        jobs.batch_generate(spark, awkward_dir, str(tmp_path), failing_model)
    committed_files = list_data_files(tmp_path / "replies")
    resumed_df = jobs.batch_generate(spark, awkward_dir, str(tmp_path), model)
    assert_matches_sql(resumed_df, jobs.batch_generate, awkward_dir)
    assert (
        committed_files
        and committed_files.items() < list_data_files(tmp_path / "replies").items()
    )


def test_scoring_weights_determine_selected_model(spark, tmp_path):
    model_metrics = [("large", 0.9, 9_000), ("small", 0.7, 100)]
    calls = [
        {
            "task": "sum",
            "model": model,
            "quality": quality,
            "cost_micros": cost,
            "latency_ms": 0,
        }
        for model, quality, cost in model_metrics
    ]
    data_dir = write_tables(tmp_path, model_calls=calls)
    assert jobs.route_model(spark, data_dir).first().model == "large"
    assert (
        jobs.route_model(spark, data_dir, ScoringWeights(cost=1 / 1_000)).first().model
        == "small"
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_learned_router_predicts_held_out_quality_and_selects_top_score(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    calls = pd.read_parquet(f"{data_dir}/model_calls.parquet")
    holdout = calls[calls.called_at >= CUTOFF]
    training = calls[(calls.called_at < CUTOFF) & calls.quality.between(0, 1)]
    routed = (
        jobs.learned_model_router(spark, data_dir, str(tmp_path))
        .toPandas()
        .merge(holdout)
    )
    assert len(routed) == len(holdout) * training.model.nunique()
    assert routed.predicted_quality.between(0, 1).all()
    grouped_by_input = routed.groupby(["task", "prompt", "candidate"], dropna=False)
    assert (grouped_by_input.predicted_quality.nunique() == 1).all()

    means = training.groupby("model")[["cost_micros", "latency_ms"]].mean().fillna(0)
    penalty = means.cost_micros / 100_000 + means.latency_ms / 50_000
    routed["score"] = routed.predicted_quality - routed.candidate.map(penalty)
    chosen_scores = routed[routed.chosen].sort_values("call_id").score
    assert chosen_scores.tolist() == pytest.approx(
        routed.groupby("call_id").score.max().tolist()
    )

    if len(training) >= 2_000:
        labeled = routed[
            (routed.candidate == routed.model) & routed.quality.between(0, 1)
        ]
        error = math.dist(labeled.quality, labeled.predicted_quality)
        assert error <= 0.7 * math.dist(
            labeled.quality, [training.quality.mean()] * len(labeled)
        )
    new_requests_df = table(
        spark, "id long, task string, prompt string", [(1, None, "")]
    )
    assert (
        route_requests(new_requests_df, "id", f"{tmp_path}/router")
        .where("chosen")
        .count()
        == 1
    )


def test_router_stays_accurate_with_long_shared_prompt_prefix(
    spark, large_dir, tmp_path
):
    prefix = " ".join(f"filler{number}" for number in range(2_000))
    calls_df = read_table(spark, large_dir, "model_calls").where(
        "quality between 0 and 1"
    )
    calls_df = calls_df.withColumn("prompt", F.concat(F.lit(f"{prefix} "), "prompt"))
    calls_df.repartition(8).write.parquet(f"{tmp_path}/model_calls.parquet")
    routed_df = jobs.learned_model_router(spark, str(tmp_path)).join(
        calls_df.drop("prompt"), "call_id"
    )
    labeled = routed_df.where("candidate = model").toPandas()
    baseline_error = math.dist(labeled.quality, [labeled.quality.mean()] * len(labeled))
    assert math.dist(labeled.quality, labeled.predicted_quality) <= 0.7 * baseline_error


def test_batch_size_stays_bounded_with_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "_FOLDERS_PER_SPLIT", 3)
    batch_sizes = []

    def process_batch(batch_df):
        batch_sizes.append(batch_df.count())
        return batch_df

    assert (
        process_pending(
            spark.range(700), ["id"], process_batch, f"{tmp_path}/out", 100
        ).count()
        == 700
    )
    assert len(batch_sizes[1:]) == 7 and max(batch_sizes[1:]) < 130


def test_null_prompts_bypass_python_and_local_model_has_no_fixed_partition_count(spark):
    requests_df = make_prompts_df(spark, "a", None).checkpoint()
    responses_df = generate(
        requests_df, local_model(lambda request: request.prompt.upper())
    )
    assert collect_sorted_rows(responses_df.select("id", "attempts", "response")) == [
        (0, 1, "A"),
        (1, 0, None),
    ]
    assert "isnull(prompt" in get_final_plan(
        responses_df
    ) and "BY_NUM" not in get_final_plan(responses_df)
