"""Evaluate freshness on a wall-clock schedule, so that an idle log is also detected."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataproof.functions.time import epoch_micros, floor_div, to_micros
from dataproof.functions.values import is_true
from dataproof.operators.skew import latest_per_key, prefix_scan
from dataproof.operators.timeliness.events import is_update
from dataproof.operators.timeliness.freshness import age_limit_micros, merge_spans
from dataproof.sources.merging_table import MergingTable
from dataproof.streaming.job import StreamJob

_VERDICT_SCHEMA = "checked_at timestamp, last_received_at timestamp, log_alive boolean, stale_assets long"
_TICKS_PER_CHUNK = 4_096


@dataclass(frozen=True)
class TickSchedule:
    """A schedule that ticks at the fixed interval `every`, from `start` up to `now()`."""

    start: datetime
    every: timedelta
    now: Callable[[], datetime] = lambda: datetime.now(UTC)

    def ticks_until(self, time_micros: int) -> int:
        """Return the number of ticks at or before a time in epoch microseconds."""
        return max(
            (time_micros - epoch_micros(self.start)) // to_micros(self.every) + 1, 0
        )

    def time_of(self, tick: Column) -> Column:
        """Convert a tick index to epoch microseconds."""
        return tick * to_micros(self.every) + epoch_micros(self.start)

    def first_from(self, time_micros: Column) -> Column:
        """Return the index of the first tick at or after a time in epoch microseconds."""
        return F.greatest(self.last_until(time_micros - 1) + 1, F.lit(0))

    def last_until(self, time_micros: Column) -> Column:
        """Return the index of the last tick at or before a time in epoch microseconds."""
        return floor_div(time_micros - epoch_micros(self.start), to_micros(self.every))


class HeartbeatSensor:
    """Emits a verdict per tick with the log's latest `received_at` and the stale asset count.

    Each tick reflects the rows received by that time. The stream only maps rows to the ticks they
    affect, regardless of order or lateness; evaluation is driven by the schedule alone. If rows
    arrive after their tick was evaluated, the next call to `judge` recomputes its verdict.
    """

    def __init__(
        self,
        events: DataFrame,
        assets: DataFrame,
        schedule: TickSchedule,
        patience: timedelta,
        folder: str,
    ) -> None:
        spark = events.sparkSession
        self._assets = assets
        self._clock = schedule
        self._patience = patience
        schema = "asset_key string, first long, last long, received long, batch long"
        self._evidence = MergingTable(
            spark, f"{folder}/evidence", StructType.fromDDL(schema), _merge_observations
        )
        self._verdicts = MergingTable(
            spark,
            f"{folder}/results",
            StructType.fromDDL(f"{_VERDICT_SCHEMA}, batch long"),
            _get_latest_verdicts,
        )
        self.stream = StreamJob(
            events.writeStream.foreachBatch(self._on_batch), folder, self.read
        )

    def read(self) -> DataFrame:
        """Return the verdicts computed so far."""
        return self._verdicts.read().drop("batch")

    def judge(self) -> DataFrame:
        """Evaluate all due ticks and upsert their verdicts, even if no events have arrived."""
        schedule = self._clock
        evidence = self._evidence.read_unmerged()
        progress_df = self._verdicts.read_unmerged().agg(
            F.unix_micros(F.max("checked_at")), F.coalesce(F.max("batch"), F.lit(-1))
        )
        last_checked_micros, batch_id = progress_df.first()
        evaluated_ticks = (
            0
            if last_checked_micros is None
            else schedule.ticks_until(last_checked_micros)
        )
        pending_bounds_df = evidence.filter(F.col("batch") > batch_id).agg(
            F.least(F.min("first"), F.lit(evaluated_ticks)),
            F.greatest(F.max("batch"), F.lit(batch_id)),
        )
        start_tick, batch_id = pending_bounds_df.first()
        stop_tick = max(
            schedule.ticks_until(epoch_micros(schedule.now())), evaluated_ticks
        )
        if start_tick < stop_tick:
            verdicts = self._verdicts_for(start_tick, stop_tick, evidence)
            self._verdicts.upsert(
                verdicts.withColumn("batch", F.lit(batch_id).cast("long"))
            )
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record a batch's asset freshness intervals and log activity.

        Rows with a null `asset_key` record log activity at the first tick at or after receipt.
        """
        schedule = self._clock
        event_micros = F.unix_micros("event_time")
        received_micros = F.unix_micros("received_at")
        age_limits_df = self._assets.select(
            "asset_key", age_limit_micros().alias("limit")
        )
        updates_df = batch_df.filter(is_update()).join(age_limits_df, "asset_key")
        fresh_spans_df = updates_df.select(
            "asset_key",
            schedule.first_from(F.greatest(event_micros, received_micros)).alias(
                "first"
            ),
            schedule.last_until(event_micros + F.col("limit")).alias("last"),
        )
        activity_df = batch_df.select(
            schedule.first_from(received_micros).alias("first"),
            received_micros.alias("received"),
        )
        evidence = fresh_spans_df.filter("first <= last").unionByName(
            activity_df, allowMissingColumns=True
        )
        self._evidence.upsert(
            evidence.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
        )

    def _verdicts_for(
        self, start_tick: int, stop_tick: int, evidence: DataFrame
    ) -> DataFrame:
        """Compute the verdicts for ticks in [start_tick, stop_tick).

        The stale count is a running sum, as it changes only on asset creation, refresh or expiry.
        """
        schedule = self._clock
        first_active_tick = F.greatest(
            schedule.first_from(F.unix_micros("created_at")), F.lit(start_tick)
        )
        assets = self._assets.select("asset_key", first_active_tick.alias("born"))
        fresh_spans_df = evidence.filter(F.col("last") >= start_tick).join(
            assets, "asset_key"
        )
        fresh_spans_df = fresh_spans_df.withColumn(
            "first", F.greatest("first", "born")
        ).filter("first <= last")
        activity_df = evidence.filter("asset_key is null")
        deltas_df = (
            merge_spans(fresh_spans_df)
            .selectExpr("stack(2, first, -1, last + 1, 1) as (tick, change)")
            .unionByName(assets.selectExpr("born as tick", "1 as change"))
            .unionByName(
                evidence.sparkSession.range(start_tick, stop_tick).toDF("tick"), True
            )
            .unionByName(
                activity_df.selectExpr(
                    f"greatest(first, {start_tick}) as tick", "received"
                ),
                True,
            )
            .filter(F.col("tick") < stop_tick)
            .groupBy("tick")
            .agg(
                F.zeroifnull(F.sum("change")).alias("change"),
                F.max("received").alias("received"),
            )
        )
        chunk_id = floor_div(F.col("tick"), _TICKS_PER_CHUNK)
        ticks_df = prefix_scan(
            deltas_df,
            [],
            "tick",
            chunk_id,
            sums={"stale": "change"},
            maxima={"heard": "received"},
        )
        tick_micros = schedule.time_of(F.col("tick"))
        last_received_micros = F.greatest("heard", "received")
        return ticks_df.select(
            F.timestamp_micros(tick_micros).alias("checked_at"),
            F.timestamp_micros(last_received_micros).alias("last_received_at"),
            is_true(
                tick_micros - last_received_micros <= to_micros(self._patience)
            ).alias("log_alive"),
            (F.col("stale") + F.col("change")).alias("stale_assets"),
        )


def _merge_observations(evidence: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("last", "received", "batch"))
    return evidence.groupBy("asset_key", "first").agg(*max_exprs)


def _get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    return latest_per_key(verdicts, ["checked_at"], ["batch"])
