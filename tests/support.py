"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dataproof.plans.registry import equivalent_sql
from dataproof.sources.tables import SCHEMAS


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def arrow_table(ddl, rows):
    """Build an Arrow table from tuples in column order or dicts (missing columns become null)."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, ddl, rows):
    return spark.createDataFrame(arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_tables(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), f"{folder}/{name}.parquet")
    return str(folder)


def evaluate(spark, ddl, rows, expression):
    """Evaluate `expression` on each row and return the values in input order."""
    return table(spark, ddl, rows).select(expression).toArrow().column(0).to_pylist()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    arrow_result = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_to_utc(value) for value in column.to_pylist()]
        for column in arrow_result.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result, job, data_dir):
    expected = run_sql(equivalent_sql(job), data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, changed):
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, column):
    """Execute `df` and count the shuffle records written by exchanges that include `column`."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def list_data_files(folder):
    """Map each Parquet file visible to the table's readers to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
        if not any(part.startswith("_") for part in path.relative_to(folder).parts)
    }


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row):
    """Return a sort key that compares floats last, so rounding errors do not reorder rows."""

    def to_comparable(value):
        is_unorderable = value is None or isinstance(value, list)
        return type(value).__name__, repr(value) if is_unorderable else value

    non_float_keys = [
        to_comparable(value) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [repr(value) for value in row if isinstance(value, float)]


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
