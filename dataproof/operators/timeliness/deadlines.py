"""Schedule-based freshness checks for cron deadlines and daily or weekly deliveries."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataproof.functions import cron
from dataproof.functions.time import (
    DAY,
    MINUTE,
    ceil_slot_index,
    instant,
    to_micros,
    micros_between,
    slot_start,
    utc_date,
)
from dataproof.functions.values import is_true
from dataproof.operators.skew import skew_safe_join
from dataproof.operators.timeliness.events import updates_until, with_last_update

# The longest interval between fire times of a single-date schedule, which occurs for 29 February.
_MAX_CRON_CYCLE = timedelta(days=8 * 366)
_PERIOD_DAYS = {"day": 1, "week": 7}


def deadline_freshness(
    assets: DataFrame,
    events: DataFrame,
    schedule: str,
    window: timedelta,
    as_of: datetime,
) -> DataFrame:
    """Return the latest `deadline` of a cron `schedule`, `last_update` and `passed` per asset.

    An asset passes if it was updated at or after `deadline - window`, so a late update restores
    freshness.
    """
    latest = cron.latest_fire_time(F.lit(schedule), as_of - _MAX_CRON_CYCLE, as_of)
    deadline = _evaluate_once(assets.sparkSession, F.unix_micros(latest), schedule)
    return (
        with_last_update(assets, events, as_of)
        .withColumn("deadline", F.timestamp_micros(F.lit(deadline)))
        .select(
            "asset_key",
            "deadline",
            "last_update",
            _meets_deadline(window).alias("passed"),
        )
    )


def own_deadline_freshness(
    assets: DataFrame,
    events: DataFrame,
    window: timedelta,
    since: datetime,
    as_of: datetime,
) -> DataFrame:
    """Return the latest `deadline`, `last_update` and `status` per asset with a `deadline_cron`.

    The status is 'fresh', 'stale', or 'invalid_rule' if the cron expression is malformed or has not
    fired between `since` and `as_of`. Each distinct expression is evaluated once.
    """
    scheduled_assets = assets.dropna(subset="deadline_cron")
    deadlines = (
        scheduled_assets.select("deadline_cron")
        .distinct()
        .withColumn(
            "deadline", cron.latest_fire_time(F.col("deadline_cron"), since, as_of)
        )
    )
    status = (
        F.when(F.col("deadline").isNull(), "invalid_rule")
        .when(_meets_deadline(window), "fresh")
        .otherwise("stale")
    )
    return skew_safe_join(
        with_last_update(scheduled_assets, events, as_of), deadlines, "deadline_cron"
    ).select("asset_key", "deadline", "last_update", status.alias("status"))


def deadline_verdicts(
    assets: DataFrame,
    updates: DataFrame,
    schedule: str,
    window: timedelta,
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Check each asset against every `deadline` of `schedule` between `since` and `until`.

    Deadlines before an asset's `created_at` are skipped. `passed` is true if the `last_update`
    before a deadline is within `window` of it. Deadlines fall on whole minutes, so they are unioned
    with the latest update per minute and read a running maximum, which avoids a range join.
    Executors expand the parsed schedule, so the query plan does not grow with the time range.
    """
    fields = _evaluate_once(
        assets.sparkSession, cron.parse_schedule(F.lit(schedule)), schedule
    ).asDict()
    parsed_schedule = F.struct(
        *(F.lit(allowed).alias(name) for name, allowed in fields.items())
    )
    deadlines = (
        assets.withColumn(
            "deadline", F.explode(cron.fire_times(parsed_schedule, since, until))
        )
        .filter(F.col("deadline") >= F.col("created_at"))
        .select("asset_key", "deadline", F.lit(True).alias("is_due"))
    )
    next_minute = slot_start(ceil_slot_index("event_time", MINUTE), MINUTE)
    latest_per_minute = (
        updates.join(assets, "asset_key", "left_semi")
        .groupBy("asset_key", next_minute.alias("deadline"))
        .agg(F.max("event_time").alias("event_time"))
    )
    running_window = Window.partitionBy("asset_key").orderBy("deadline")
    return (
        deadlines.unionByName(latest_per_minute, allowMissingColumns=True)
        .withColumn("last_update", F.max("event_time").over(running_window))
        .filter("is_due")
        .select(
            "asset_key",
            "deadline",
            F.when(_meets_deadline(window), F.col("last_update")).alias("last_update"),
            _meets_deadline(window).alias("passed"),
        )
    )


def missed_periods(
    assets: DataFrame, events: DataFrame, since: datetime, as_of: datetime
) -> DataFrame:
    """Return the `period_start` of each UTC day or week in which an expected update is missing.

    Weeks start on Monday. One update is expected for each complete `delivery_period` between
    `since` (or the asset's creation, if later) and `as_of`.
    """
    period = F.col("delivery_period")
    days = F.coalesce(
        *(F.when(period == name, length) for name, length in _PERIOD_DAYS.items())
    )

    def truncate_to_period(date: Column) -> Column:
        return F.when(period == "week", F.trunc(date, "week")).otherwise(date)

    first_day = ceil_slot_index(F.greatest("created_at", instant(since)), DAY).cast(
        "int"
    )
    first_start = F.unix_date(
        truncate_to_period(F.date_from_unix_date(first_day + days - 1))
    )
    last_start = F.unix_date(utc_date(instant(as_of))) - days
    period_starts = F.transform(
        F.sequence(first_start, last_start, days), F.date_from_unix_date
    )
    expected = assets.filter(first_start <= last_start).select(
        "asset_key", "delivery_period", F.explode(period_starts).alias("period_start")
    )
    delivered = (
        updates_until(events, as_of)
        .select("asset_key", utc_date("event_time").alias("date"))
        .distinct()
        .withColumn("delivery_period", F.explode(F.lit(list(_PERIOD_DAYS))))
        .select(
            "asset_key",
            "delivery_period",
            truncate_to_period(F.col("date")).alias("period_start"),
        )
    )
    return expected.join(delivered, expected.columns, "left_anti")


def _meets_deadline(window: timedelta) -> Column:
    return is_true(micros_between("last_update", "deadline") <= to_micros(window))


def _evaluate_once(spark: SparkSession, expression: Column, schedule: str):
    """Evaluate a constant schedule expression and collect the result to the driver.

    Spark does not constant-fold inside lambdas, so it would repeat the calendar search per row.
    """
    result = spark.range(1, numPartitions=1).select(expression).first()[0]
    if result is None:
        raise ValueError(f"The schedule {schedule!r} is invalid or never fires.")
    return result
