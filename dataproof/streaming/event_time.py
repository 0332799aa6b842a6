"""Run a batch operator on each event-time interval of a log as the watermark passes it.

The log must arrive in `received_at` order. Rows delayed by more than `allowed_lateness` are
dropped, so the watermark is the latest `received_at` minus `allowed_lateness`. A watermark derived
from event time is unsuitable: one producer with a fast clock would cause on-time rows to be dropped.

The ordering is validated. An on-time row behind the watermark is dropped only if it duplicates an
earlier row. Otherwise it fails the sensor or, optionally, is quarantined.

Keyed state would send all rows of a hot key to one task and call Python once per key. Instead, the
few rows still needed are buffered in a table, and each batch runs as a regular Spark job with
adaptive query execution.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataproof.functions.time import (
    is_late_arrival,
    epoch_micros,
    from_epoch_micros,
    instant,
)
from dataproof.functions.values import is_true
from dataproof.sources.filesystem import entries, make_folder, touch
from dataproof.sources.sinks import MARKERS_FOLDER, read_table_or_empty, replace_table
from dataproof.streaming.deliveries import DeduplicationStore
from dataproof.streaming.job import StreamJob

_MIN_TIMESTAMP = datetime(1000, 1, 1, tzinfo=UTC)
_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)

# Takes the available rows and the newly finalized interval [start, end). Returns the results for
# that interval and the rows to buffer for later intervals.
StepFunction = Callable[[DataFrame, datetime, datetime], tuple[DataFrame, DataFrame]]


class OutOfOrderError(RuntimeError):
    """Raised when rows arrive for an interval that the sensor has already finalized."""


class Sensor(StreamJob):
    """Applies `step_fn` to each batch of `log_df` and appends to the `results` table in `folder`.

    Each batch writes its own results partition, and buffered rows alternate between two state
    folders. Replays are therefore idempotent: they read the same state and overwrite their output.

    The first column of `log_df` must be the row id. Nothing at or after `horizon` is reported. With
    `set_aside`, out-of-order rows are quarantined in the `out_of_order` table instead of raising.
    """

    def __init__(
        self,
        log_df: DataFrame,
        time_column: str,
        allowed_lateness: timedelta,
        step_fn: StepFunction,
        schema: str,
        folder: str,
        set_aside: bool = False,
        horizon: datetime | None = None,
    ):
        self._log = log_df
        self._seen = DeduplicationStore(
            log_df.sparkSession, f"{folder}/seen", log_df.columns[0]
        )
        self._set_aside = set_aside
        self._horizon = from_epoch_micros(epoch_micros(horizon or _MAX_TIMESTAMP))
        self._time = time_column
        self._lateness = allowed_lateness
        self._step = step_fn
        self._folder = folder
        super().__init__(
            log_df.writeStream.foreachBatch(self._on_batch),
            folder,
            lambda: read_table_or_empty(
                log_df.sparkSession, f"{folder}/results", StructType.fromDDL(schema)
            ),
        )

    def finish(self) -> DataFrame:
        """Catch up, then flush the open interval up to the horizon as if the stream had ended.

        Flushed results are written to the next batch's partition. If more data arrives, that batch
        overwrites them, so nothing is lost or duplicated.
        """
        self.catch_up()
        last_batch_id, watermark = max(self._progress(0), self._progress(1))
        if self._horizon > watermark:
            results_df, _ = self._step(
                self._held(last_batch_id), watermark, self._horizon
            )
            self._store_results(results_df, last_batch_id + 1)
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        _, watermark = self._progress(batch_id - 1)
        on_time_df = batch_df.filter(
            ~is_true(is_late_arrival(self._time, "received_at", self._lateness))
        )
        is_behind_watermark = F.col(self._time) < instant(watermark)
        if watermark > _MIN_TIMESTAMP:
            self._refuse(
                self._seen.unseen(on_time_df.filter(is_behind_watermark)),
                watermark,
                batch_id,
            )
        # A bad `received_at` must not advance the watermark. Such rows are late or future-dated.
        valid_df = on_time_df.filter(F.col("received_at") <= instant(datetime.now(UTC)))
        max_received_at = get_max_timestamp(valid_df, "received_at")
        next_watermark = max(
            watermark, min(max_received_at - self._lateness, self._horizon)
        )
        accepted_df = on_time_df.filter(~is_behind_watermark)
        results_df, buffered_df = self._step(
            accepted_df.unionByName(self._held(batch_id - 1)), watermark, next_watermark
        )
        self._store_results(results_df, batch_id)
        replace_table(buffered_df, self._held_path(batch_id))
        marker = f"{batch_id}_{epoch_micros(next_watermark)}"
        touch(
            batch_df.sparkSession,
            f"{self._held_path(batch_id)}/{MARKERS_FOLDER}/{marker}",
        )
        self._seen.record(accepted_df, batch_id)

    def _refuse(
        self, out_of_order_df: DataFrame, watermark: datetime, batch_id: int
    ) -> None:
        if out_of_order_df.isEmpty():
            return
        if not self._set_aside:
            raise OutOfOrderError(
                f"{out_of_order_df.count()} new rows of batch {batch_id} happened before {watermark}, which is "
                "already final. Deliver the log in received_at order or in one batch, or let the "
                "sensor set such rows aside."
            )
        replace_table(out_of_order_df, f"{self._folder}/out_of_order/batch={batch_id}")

    def _store_results(self, results_df: DataFrame, batch_id: int) -> None:
        replace_table(results_df, f"{self._folder}/results/batch={batch_id}")

    def _held_path(self, batch_id: int) -> str:
        return f"{self._folder}/held/{batch_id % 2}"

    def _held(self, batch_id: int) -> DataFrame:
        return read_table_or_empty(
            self._log.sparkSession, self._held_path(batch_id), self._log.schema
        )

    def _progress(self, batch_id: int) -> tuple[int, datetime]:
        """Return the batch id and watermark last committed to the state folder for `batch_id`."""
        markers = entries(
            self._log.sparkSession, f"{self._held_path(batch_id)}/{MARKERS_FOLDER}"
        )
        if not markers:
            return -1, _MIN_TIMESTAMP
        committed_batch_id, watermark_micros = map(int, max(markers).split("_"))
        return committed_batch_id, from_epoch_micros(watermark_micros)


@dataclass(frozen=True)
class Heartbeats:
    """Signals that a log has delivered every row it received up to a given time.

    A sensor derives its watermark from `received_at`. If all sources go idle, which is when the
    sensor matters most, only a heartbeat can advance the watermark.
    """

    spark: SparkSession
    path: str

    def attach(self, log_df: DataFrame) -> DataFrame:
        """Union the `log_df` stream with heartbeat rows, which have only `received_at` set."""
        make_folder(self.spark, self.path)
        heartbeats_df = self.spark.readStream.schema("received_at timestamp").parquet(
            self.path
        )
        return log_df.unionByName(heartbeats_df, allowMissingColumns=True)

    def send(self, delivered_until: datetime) -> None:
        """Emit a heartbeat. A sensor must not read it before the rows it covers."""
        heartbeat_df = self.spark.range(1, numPartitions=1).select(
            instant(delivered_until)
        )
        heartbeat_df.toDF("received_at").write.parquet(self.path, mode="append")


def get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return the maximum of a timestamp column, or `_MIN_TIMESTAMP` if it has no values."""
    max_micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return _MIN_TIMESTAMP if max_micros is None else from_epoch_micros(max_micros)
