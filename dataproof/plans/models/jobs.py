"""Jobs that process the LLM call log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.replies import (
    ACCEPTED,
    reply_text,
    classify_reply,
    style_checks,
)
from dataproof.functions.time import instant
from dataproof.operators.incremental import process_pending
from dataproof.operators.models import routing
from dataproof.operators.models.clients import local_model, unreliable_echo
from dataproof.operators.models.generation import Model, generate
from dataproof.operators.models.usage import daily_usage
from dataproof.plans.common import CUTOFF, resolve_output_folder
from dataproof.sources.tables import read_table

_OFFLINE_MODEL = local_model(unreliable_echo)


def batch_generate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model = _OFFLINE_MODEL,
) -> DataFrame:
    """Run batch inference on the logged prompts and store the responses, resuming on restart."""
    prompts = (
        _read_calls(spark, data_dir)
        .groupBy("request_id")
        .agg(F.min_by("prompt", "call_id").alias("prompt"))
    )
    path = f"{resolve_output_folder(spark, out_dir)}/replies"
    responses = process_pending(
        prompts,
        ["request_id"],
        lambda batch: generate(batch, model),
        path,
        model.requests_per_commit,
    )
    return responses.select("request_id", "attempts", "status", "response")


def classify_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response as accepted, retryable or permanently failed."""
    reply = F.col("reply")
    verdict = classify_reply(reply)
    return _read_calls(spark, data_dir).select(
        "call_id",
        verdict.alias("verdict"),
        F.when(verdict == ACCEPTED, reply_text(reply)).alias("description"),
    )


def check_description_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each accepted response against the style guide, which a prompt cannot enforce."""
    check_columns = style_checks(F.col("reply"))
    accepted = _read_calls(spark, data_dir).filter(
        classify_reply(F.col("reply")) == ACCEPTED
    )
    return accepted.withColumns(check_columns).select("call_id", *check_columns)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate generated, failed and retried request counts and cost by day and model."""
    return daily_usage(_read_calls(spark, data_dir))


def route_model(
    spark: SparkSession,
    data_dir: str,
    weights: routing.ScoringWeights = routing.DEFAULT_WEIGHTS,
) -> DataFrame:
    """Select the best model for each task type by weighted quality, cost and latency."""
    return routing.best_model_per_task(_read_calls(spark, data_dir), weights)


def learned_model_router(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    weights: routing.ScoringWeights = routing.DEFAULT_WEIGHTS,
) -> DataFrame:
    """Train and save a quality predictor on calls before `cutoff`, and use it to route the rest."""
    calls = _read_calls(spark, data_dir)
    before_cutoff = F.col("called_at") < instant(cutoff)
    router_path = f"{resolve_output_folder(spark, out_dir)}/router"
    routing.train_router(calls.filter(before_cutoff), router_path)
    return routing.route_requests(
        calls.filter(~before_cutoff), "call_id", router_path, weights
    )


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_calls")
