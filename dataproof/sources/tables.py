"""The platform's tables, each stored as a file or folder at `<data_dir>/<name>.parquet`."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dataproof.sources.filesystem import entries

_USER = """
    user_id bigint, first_name string, last_name string, email string, account_type string,
    country string, birth_date string, balance decimal(18,2), lat double, lon double,
    signed_up_at timestamp
"""

SCHEMAS = {
    "assets": """
        asset_key string, owner string, is_external boolean, description string,
        tags array<string>, parents array<string>, max_lag_minutes int, deadline_cron string,
        delivery_period string, created_at timestamp
    """,
    "asset_events": """
        event_id bigint, asset_key string, run_id bigint, event_type string, event_time timestamp,
        received_at timestamp, partition_date date, row_count bigint, message string
    """,
    "check_history": """
        result_id bigint, asset_key string, check_name string, dimension string, severity string,
        passed boolean, total_count bigint, failed_count bigint, evaluated_at timestamp,
        received_at timestamp
    """,
    "courses": """
        course_id bigint, sku string, title string, price decimal(18,2), published_at timestamp
    """,
    "course_reviews": """
        course_review_id bigint, course_id bigint, user_id bigint, rating int, recommended int,
        review_text string, created_at timestamp, loaded_at timestamp
    """,
    "app_users": _USER,
    "user_replica": f"{_USER}, synced_at timestamp",
    "ledger_entries": """
        entry_id bigint, ledger string, tx_id bigint, sender string, receiver string, seq bigint,
        amount decimal(18,2), booked_at timestamp
    """,
    "order_csv": "line_id bigint, file_name string, line_no int, landed_at timestamp, line string",
    "issue_responses": """
        response_id bigint, issue_id bigint, repo string, fetched_at timestamp, http_status int,
        payload string, marked_duplicate_of bigint
    """,
    "deck_files": """
        path string, size_bytes bigint, modified_at timestamp, content string,
        page_texts array<string>
    """,
    "model_calls": """
        call_id bigint, request_id bigint, attempt int, task string, model string, prompt string,
        reply string, quality double, cost_micros bigint, latency_ms int, called_at timestamp
    """,
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string
    """,
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string
    """,
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that inspect that schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class StoredTables(Mapping[str, DataFrame]):
    """A mapping of table name to DataFrame for all tables in a folder, loaded lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        files = (name for name in entries(spark, data_dir) if name.endswith(".parquet"))
        self._names = sorted(name.removesuffix(".parquet") for name in files)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        read_fn = read_table if name in SCHEMAS else read_as_stored
        return read_fn(self._spark, self._data_dir, name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files, oldest first, with at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a plain path to be a folder; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def create_inline_table(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a list of rules, from column values and a DDL schema."""
    parsed_schema = StructType.fromDDL(schema)
    if set(columns) != set(parsed_schema.names):
        raise ValueError(
            f"Got columns {sorted(columns)} for a schema of {parsed_schema.names}."
        )
    return spark.createDataFrame(
        pa.table(dict(columns)).select(parsed_schema.names), parsed_schema
    )
