"""Parse order files loaded as one row per CSV `line`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.sources.csv_files import NULL_TOKENS, parse_lines

ORDER_SCHEMA = "order_id bigint, item_id bigint, amount decimal(18,2), ordered_on date, note string"
ORDER_TEXT_SCHEMA = (
    "order_id string, item_id string, amount string, ordered_on string, note string"
)

_ID_PATTERNS = {"order_id": "[0-9]{1,18}", "item_id": "[0-9]{1,18}"}


def parse_typed_orders(
    lines_df: DataFrame,
    schema: str = ORDER_SCHEMA,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse the data lines into typed columns and a parse `status`."""
    return parse_lines(
        _filter_data_lines(lines_df), schema, null_tokens, 1, _ID_PATTERNS
    )


def parse_orders_as_strings(lines_df: DataFrame) -> DataFrame:
    """Parse the data lines into string columns and a `status`. Only null tokens become null."""
    return parse_lines(_filter_data_lines(lines_df), ORDER_TEXT_SCHEMA, index_fields=1)


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines. The first field of each remaining line is a row index."""
    return lines_df.filter((F.col("line_no") != 1) & (F.col("line") != ""))
