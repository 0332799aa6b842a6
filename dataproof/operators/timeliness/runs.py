"""Run outcomes and failure reasons per asset."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.functions.time import instant, micros_between, seconds
from dataproof.operators.timeliness.events import (
    CANCELED,
    FAILED,
    MATERIALIZED,
    QUEUED,
    STARTED,
    first_event_time,
    has_type,
)

_RUN_KEYS = ["asset_key", "run_id"]
_OUTCOMES = ("succeeded", "failed", "canceled", "unfinished")


def run_outcomes(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each asset's run counts by outcome, mean wait and duration, and `top_failure`.

    Outcome precedence is succeeded, failed, canceled, unfinished, so a run that materialized the
    asset succeeded even after a failure. `top_failure` is the message seen in the most failed runs.
    """
    run_events = events.filter(F.col("event_time") <= instant(as_of)).dropna(
        subset=_RUN_KEYS
    )
    event_types = (QUEUED, STARTED, MATERIALIZED, FAILED, CANCELED)
    outcome = (
        F.when(F.col(MATERIALIZED).isNotNull(), "succeeded")
        .when(F.col(FAILED).isNotNull(), "failed")
        .when(F.col(CANCELED).isNotNull(), "canceled")
        .otherwise("unfinished")
    )
    outcomes = (
        run_events.groupBy(*_RUN_KEYS)
        .agg(
            *(
                first_event_time(event_type).alias(event_type)
                for event_type in event_types
            )
        )
        .groupBy("asset_key")
        .agg(
            F.count("*").alias("runs"),
            *(F.count_if(outcome == name).alias(f"{name}_runs") for name in _OUTCOMES),
            seconds(F.avg(micros_between(QUEUED, STARTED))).alias("mean_wait_seconds"),
            seconds(F.avg(micros_between(STARTED, MATERIALIZED))).alias(
                "mean_run_seconds"
            ),
        )
    )
    top_failures = (
        run_events.filter(has_type(FAILED) & F.col("message").isNotNull())
        .join(
            run_events.filter(has_type(MATERIALIZED)).select(*_RUN_KEYS).distinct(),
            _RUN_KEYS,
            "left_anti",
        )
        .groupBy("asset_key", "message")
        .agg((-F.count_distinct("run_id")).alias("rarity"))
        .groupBy("asset_key")
        .agg(F.min(F.struct("rarity", "message"))["message"].alias("top_failure"))
    )
    return outcomes.join(top_failures, "asset_key", "left")
