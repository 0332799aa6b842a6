"""Parse stored issue tracker responses and keep the latest record for each issue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataproof.functions.binding import with_pushdown_barrier
from dataproof.functions.json import object_members, string_value
from dataproof.operators.skew import latest_per_key
from dataproof.sources.merging_table import MergingTable
from dataproof.sources.sinks import replace_table
from dataproof.sources.workspace import cached

_ISSUE_SCHEMA = """
    issue_id bigint, response_id bigint, repo string, fetched_at timestamp, title string,
    body string, state string, marked_duplicate_of bigint
"""
_JSON_FIELDS = ("title", "body", "state")


def parse_responses(responses: DataFrame, unique_names: bool = False) -> DataFrame:
    """Parse `title`, `body` and `state` from each payload and add a rejection `reason`.

    Fields that are not JSON strings become null. `reason` is 'not_an_object', 'no_title',
    'repeated_name' (only with `unique_names`), or null for a valid response.
    """
    payload = F.col("payload")
    members = F.col("_members")
    reason = (
        F.when(members.isNull(), "not_an_object")
        .when(F.lit(unique_names) & F.try_parse_json(payload).isNull(), "repeated_name")
        .when(F.col("title").isNull(), "no_title")
    )
    return (
        responses.withColumn(
            "_members", with_pushdown_barrier(object_members(payload, _JSON_FIELDS))
        )
        .withColumns({name: string_value(members[name]) for name in _JSON_FIELDS})
        .withColumn("reason", reason)
        .drop("_members")
    )


def get_latest_issues(responses: DataFrame) -> DataFrame:
    """Return one row per issue, taken from its latest valid response."""
    return _latest(_select_valid_issues(parse_responses(responses)))


def issue_table(spark: SparkSession, path: str) -> MergingTable:
    """Return the table at `path` that stores the latest version of each issue."""
    return MergingTable(spark, path, StructType.fromDDL(_ISSUE_SCHEMA), _latest)


def load_responses(
    responses: DataFrame,
    issues: MergingTable,
    quarantine_path: str,
    load_id: str,
    unique_names: bool = False,
) -> None:
    """Upsert one load's valid responses into `issues` and quarantine the rest with their reason.

    Each issue keeps its latest version, so loads are idempotent and may arrive in any order.
    """
    parsed = parse_responses(responses, unique_names)
    is_rejected = F.col("reason").isNotNull()
    with cached(
        parsed.withColumn("payload", F.when(is_rejected, F.col("payload")))
    ) as validated:
        replace_table(
            validated.filter(is_rejected).drop(*_JSON_FIELDS),
            f"{quarantine_path}/load={load_id}",
        )
        issues.upsert(_select_valid_issues(validated))


def issue_text() -> Column:
    """Concatenate an issue's title and body, separated by a newline."""
    return F.concat_ws("\n", "title", "body")


def _select_valid_issues(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        *StructType.fromDDL(_ISSUE_SCHEMA).names
    )


def _latest(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["issue_id"], ["fetched_at", "response_id"])
