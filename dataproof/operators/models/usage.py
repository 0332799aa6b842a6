"""Usage and cost metrics from model call logs, which have one row per request attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.functions.replies import ACCEPTED, classify_reply
from dataproof.functions.time import utc_date
from dataproof.operators.skew import latest_per_key


def daily_usage(calls: DataFrame) -> DataFrame:
    """Return generated, failed and retried request counts and cost per `run_date` and `model`.

    A request takes its date, model and outcome from its final attempt, but its cost includes all
    attempts. Attempts logged more than once are deduplicated, keeping the latest entry. Replies
    are classified up front to avoid shuffling their text.
    """
    classified = calls.select(
        "request_id",
        "attempt",
        "call_id",
        "model",
        utc_date("called_at").alias("run_date"),
        (classify_reply(F.col("reply")) == ACCEPTED).alias("accepted"),
        F.coalesce("cost_micros", F.lit(0)).alias("cost_micros"),
    )
    requests = (
        latest_per_key(classified, ["request_id", "attempt"], ["call_id"])
        .groupBy("request_id")
        .agg(
            F.max(F.struct("attempt", "run_date", "model", "accepted")).alias("final"),
            F.sum("cost_micros").alias("cost_micros"),
        )
        .select("final.*", "cost_micros")
    )
    return requests.groupBy("run_date", "model").agg(
        F.count("*").alias("requests"),
        F.count_if("accepted").alias("generated_count"),
        F.count_if(~F.col("accepted")).alias("failed_count"),
        F.count_if(F.col("attempt") > 1).alias("retried_count"),
        F.sum("cost_micros").alias("cost_micros"),
    )
