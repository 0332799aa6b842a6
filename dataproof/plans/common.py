"""Defaults and output helpers shared by all jobs."""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dataproof.operators.quality.checks import Check
from dataproof.operators.quality.suite import run_and_store
from dataproof.sources.sinks import replace_table
from dataproof.sources.tables import read_table
from dataproof.sources.workspace import get_application_folder

# The start of the platform's logs, the default reporting time, and the cutoff between
# training data and inference data.
LOG_START = datetime(2023, 12, 4, tzinfo=UTC)
AS_OF = datetime(2024, 1, 30, 12, tzinfo=UTC)
CUTOFF = datetime(2024, 1, 16, tzinfo=UTC)

# Platform-wide timeliness SLAs.
LATENCY_WINDOW = timedelta(hours=1)
DAILY_DEADLINE = "0 9 * * *"
DEADLINE_WINDOW = timedelta(hours=3)
MAX_QUEUE_WAIT = timedelta(minutes=15)

ACCOUNT_TYPES = ("checking", "savings")
# Transfer sequence numbers are scoped to a ledger and an ordered (sender, receiver) pair.
SEQUENCE_KEYS = ("ledger", "sender", "receiver")

log = logging.getLogger("dataproof")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a unique path under the cluster's shared folder."""
    folder = out_dir or f"{get_application_folder(spark)}/output-{uuid.uuid4().hex}"
    log.info("Writing to %s", folder)
    return folder


def check_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    check: Check,
    out_dir: str | None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Run one check, write its `result` and `violations` tables, and return the violations.

    For checks that return entire rows as violations, use `columns` to prune the scan.
    """
    df = read_table(spark, data_dir, table).select(*columns)
    return run_and_store(
        df, table, check, resolve_output_folder(spark, out_dir)
    ).violations


def report(counts: DataFrame, folder: str) -> None:
    """Write a run's single-row `counts` to its `summary` table and log the row."""
    log.info(
        "Finished: %s", replace_table(counts, f"{folder}/summary").first().asDict()
    )
