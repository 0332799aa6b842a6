"""Anomaly detection and forecasting based on each asset's history rather than manual thresholds."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dataproof.functions.time import HOUR, instant, micros_between, seconds, slot
from dataproof.operators.skew import with_lookback_columns
from dataproof.operators.timeliness.events import is_update, updates_until

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def anomalous_freshness(
    assets: DataFrame,
    events: DataFrame,
    as_of: datetime,
    sigmas: float = 3,
    min_gaps: int = 5,
) -> DataFrame:
    """Flag assets whose time since the last update is unusually long at `as_of`.

    The threshold is the median gap between updates plus `sigmas` robust standard deviations (Leys
    et al., 2013), so past outages do not inflate it. `status` is 'never_updated' or 'late', which
    fail the check, or 'insufficient_history' or 'on_time', which pass.
    """
    gap, frequency = F.col("gap"), F.col("times")
    gap_stats = (
        _gap_counts(updates_until(events, as_of))
        .withColumn(
            "median",
            F.percentile(gap, 0.5, frequency).over(Window.partitionBy("asset_key")),
        )
        .groupBy("asset_key")
        .agg(
            *_history_aggregates(),
            F.max("median").alias("median"),
            F.percentile(F.abs(gap - F.col("median")), 0.5, frequency).alias(
                "deviation"
            ),
        )
    )
    median_gap = F.when(F.col("gaps") >= min_gaps, F.col("median"))
    allowed_gap = median_gap + sigmas * _MAD_TO_SIGMA * F.col("deviation")
    status = (
        F.when(F.col("last_update").isNull(), "never_updated")
        .when(median_gap.isNull(), "insufficient_history")
        .when(micros_between("last_update", instant(as_of)) > allowed_gap, "late")
        .otherwise("on_time")
    )
    return assets.join(gap_stats, "asset_key", "left").select(
        "asset_key",
        "last_update",
        F.coalesce("gaps", F.lit(0)).alias("gaps"),
        seconds(median_gap).alias("median_gap_seconds"),
        seconds(allowed_gap).alias("allowed_seconds"),
        status.alias("status"),
        (~status.isin("never_updated", "late")).alias("passed"),
    )


def forecast_updates(
    events: DataFrame,
    cutoff: datetime,
    coverage: float = 0.9,
    min_grace: float = 0.25,
    min_gaps: int = 5,
) -> DataFrame:
    """Forecast `expected_at` and `late_after` for each asset's first update at or after `cutoff`.

    Only updates before the cutoff are used. Missed runs do not shift an asset's schedule, so the
    forecast advances from the last update by whole median gaps until it reaches the cutoff. The
    grace period is the `coverage` quantile of the gaps minus the median, which gives irregular
    assets more tolerance, and is at least `min_grace` times the median gap.
    """
    quantiles = F.percentile("gap", F.lit([0.5, coverage]), F.col("times"))
    gap_stats = (
        _gap_counts(
            events.filter(is_update() & (F.col("event_time") < instant(cutoff)))
        )
        .groupBy("asset_key")
        .agg(
            *_history_aggregates(),
            quantiles[0].alias("usual"),
            quantiles[1].alias("long"),
        )
        .filter(F.col("gaps") >= min_gaps)
    )
    median_gap = F.col("usual")
    expected_gap = (
        F.ceil(micros_between("last_update", instant(cutoff)) / median_gap) * median_gap
    )
    grace_period = F.greatest(F.col("long") - median_gap, min_grace * median_gap)

    def add_to_last_update(duration: Column) -> Column:
        return F.timestamp_micros(F.unix_micros("last_update") + F.ceil(duration))

    return gap_stats.select(
        "asset_key",
        "last_update",
        add_to_last_update(expected_gap).alias("expected_at"),
        add_to_last_update(expected_gap + grace_period).alias("late_after"),
    )


def recommend_max_lag(
    assets: DataFrame,
    events: DataFrame,
    as_of: datetime,
    margin: float = 0.1,
    min_gaps: int = 5,
) -> DataFrame:
    """Assess `max_lag_minutes` and suggest a new value for each asset with enough history.

    `fit` is 'unset'; 'too_tight' if the limit is below the median gap, making the asset stale in
    normal operation; 'too_loose' if a missed update would go undetected; or 'good'.
    `suggested_lag_minutes` is the threshold from `anomalous_freshness`, but at least `1 + margin`
    times the median gap.
    """
    max_lag = F.col("max_lag_minutes")
    median_gap = F.col("median_gap_seconds") / 60
    fit = (
        F.when(max_lag.isNull() | (max_lag <= 0), "unset")
        .when(max_lag < median_gap, "too_tight")
        .when(max_lag >= 2 * median_gap, "too_loose")
        .otherwise("good")
    )
    suggested_lag = F.ceil(
        F.greatest(F.col("allowed_seconds") / 60, median_gap + median_gap * margin)
    )
    return (
        anomalous_freshness(assets, events, as_of, min_gaps=min_gaps)
        .dropna(subset="median_gap_seconds")
        .join(assets, "asset_key")
        .select(
            "asset_key",
            max_lag,
            median_gap.alias("median_gap_minutes"),
            suggested_lag.alias("suggested_lag_minutes"),
            fit.alias("fit"),
        )
    )


def anomalous_loads(events: DataFrame, lookback: int = 7, factor: int = 2) -> DataFrame:
    """Return loads whose `row_count` differs from `baseline` by a ratio greater than `factor`.

    The baseline is the median of the asset's previous `lookback` loads; `lookback` must be odd.
    Loads with less history are skipped. `direction` is 'low' or 'high'.
    """
    if lookback % 2 == 0:
        raise ValueError(
            "The history must be an odd number of loads, so that one is the median."
        )

    def compute_baseline(window: WindowSpec) -> dict[str, Column]:
        lagged_counts = [
            F.lag("row_count", offset).over(window) for offset in range(1, lookback + 1)
        ]
        median = F.sort_array(F.array(*lagged_counts))[lookback // 2]
        return {"baseline": F.when(lagged_counts[-1].isNotNull(), median)}

    loads = events.filter(is_update() & (F.col("row_count") >= 0)).select(
        "event_id", "asset_key", "event_time", "row_count"
    )
    direction = F.when(
        F.try_multiply("row_count", F.lit(factor)) < F.col("baseline"), "low"
    ).when(F.col("row_count") > F.try_multiply("baseline", F.lit(factor)), "high")
    anomalies = with_lookback_columns(
        loads,
        keys=["asset_key"],
        order=["event_time", "event_id"],
        stretch=slot("event_time", HOUR),
        depth=lookback,
        columns=compute_baseline,
        distinct=True,
        keep=direction.isNotNull(),
    )
    return anomalies.withColumn("direction", direction)


def _gap_counts(updates: DataFrame) -> DataFrame:
    """Return a per-asset histogram of the gaps between distinct update times.

    `gap` is in microseconds and `times` is its frequency. An asset's gaps sum to at most the time
    span T of the log, so there are fewer than sqrt(2T) distinct values: a few million for a year,
    regardless of the number of updates. This makes exact medians safe for a hot asset. The first
    update has a null gap.

    The first and last updates of each hour are not aggregated, and are the only rows with an
    `event_time`. A gap may therefore appear in several rows, whose `times` must be summed.
    """

    def compute_gap(window: WindowSpec) -> dict[str, Column]:
        return {"gap": micros_between(F.lag("event_time").over(window), "event_time")}

    counts = with_lookback_columns(
        updates.select("asset_key", "event_time"),
        keys=["asset_key"],
        order=["event_time"],
        stretch=slot("event_time", HOUR),
        depth=1,
        columns=compute_gap,
        distinct=True,
        merge=lambda df: df.groupBy("asset_key", "gap").agg(
            F.count("*").alias("times")
        ),
    )
    return counts.fillna({"times": 1})


def _history_aggregates() -> list[Column]:
    """Return aggregate expressions over `_gap_counts` for the last update time and gap count."""
    return [
        F.max("event_time").alias("last_update"),
        (F.sum("times") - 1).alias("gaps"),
    ]
