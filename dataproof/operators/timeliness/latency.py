"""Event arrival latency metrics. Redelivered events are deduplicated."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.time import to_micros, micros_between, seconds, utc_date


def late_arrivals(events: DataFrame, limit: timedelta) -> DataFrame:
    """Return each asset's event count, count of events delayed beyond `limit`, and max delay."""
    late_count = F.count_if(F.col("delay") > to_micros(limit))
    return (
        _arrival_delays(events.dropna(subset="asset_key"), F.col("asset_key"))
        .groupBy("asset_key")
        .agg(
            F.count("*").alias("total_count"),
            late_count.alias("failed_count"),
            seconds(F.max("delay")).alias("max_delay_seconds"),
            (late_count == 0).alias("passed"),
        )
    )


def daily_delay_quantiles(
    events: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.0005
) -> DataFrame:
    """Return the `events` count, named delay quantiles and `max_seconds` per UTC arrival date.

    Each quantile is an observed delay in seconds with a relative rank error of at most
    `rank_error`. The quantile sketches are small and mergeable, so no task sorts a full day.
    """
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        _arrival_delays(events, utc_date("received_at").alias("received_on"))
        .groupBy("received_on")
        .agg(
            F.count("*").alias("events"),
            *(
                seconds(estimates[index]).alias(name)
                for index, name in enumerate(quantiles)
            ),
            seconds(F.max("delay")).alias("max_seconds"),
        )
    )


def _arrival_delays(events: DataFrame, group_col: Column) -> DataFrame:
    delay = micros_between("event_time", "received_at").alias("delay")
    return events.select("event_id", group_col, delay).distinct()
