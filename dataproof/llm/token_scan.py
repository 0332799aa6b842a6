"""Count the tokens per document in flat token files that have no index.

Files are split into blocks, which are scanned in parallel for the end-of-document id. A document
may span any number of blocks, so a prefix scan over per-block summaries then gives each block the
number of documents that ended before it and the end offset of the last one.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataproof.functions.paths import relative_to
from dataproof.llm.support.arrays import to_lists
from dataproof.llm.support.scratch import materialize
from dataproof.operators.skew import prefix_scan
from dataproof.sources.filesystem import qualified_uri
from dataproof.sources.folders import connect, list_folder

_BLOCK_SUMMARY_SCHEMA = (
    "file string, block long, found long, last long, cut_off boolean, ends array<long>"
)
_BLOCKS_PER_TASK = 16
_BLOCKS_PER_STRETCH = 4_096


def scan_token_files(
    spark: SparkSession,
    folder: str,
    end_id: int,
    id_type: str = "<u2",
    suffix: str = ".bin",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the files under `folder` whose names end in `suffix`.

    Each file is a raw array of NumPy dtype `id_type` in which `end_id` terminates each document.
    The columns are `file` (relative to the folder), `document` (zero-based index within the file),
    `start`, `n_tokens` (including the end id) and `terminated`, which is false for trailing tokens
    after the last end id.

    An end id directly after another is an empty document of one token. Empty files and folders
    produce no rows, and a file that ends in the middle of an id raises an error.
    """
    itemsize = np.dtype(id_type).itemsize
    uri = qualified_uri(spark, folder)
    if not 0 <= end_id <= np.iinfo(id_type).max or block_tokens < 1:
        raise ValueError(
            f"The end id must fit {id_type}, and a block must hold a token."
        )
    column_names = StructType.fromDDL(_BLOCK_SUMMARY_SCHEMA).names

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = connect(uri)
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            start, (num_tokens, remainder) = block["block"] * block_tokens, divmod(
                block["bytes"], itemsize
            )
            if remainder:
                raise ValueError(f"{block['file']} ends in the middle of an id.")
            with fs.open_input_file(root + block["file"]) as file:
                data = file.read_at(
                    itemsize * min(block_tokens, num_tokens - start), itemsize * start
                )
            is_end = np.frombuffer(data, id_type) == end_id
            is_truncated = start + len(is_end) == num_tokens and not is_end[-1]
            is_end[-1] |= is_truncated
            if len(ends := start + 1 + np.flatnonzero(is_end)):
                summary = [
                    block["file"],
                    block["block"],
                    len(ends),
                    int(ends[-1]),
                    is_truncated,
                ]
                columns = [
                    *([value] for value in summary),
                    to_lists(ends, [0, len(ends)]),
                ]
                yield pa.record_batch(columns, column_names)

    blocks_df = _blocks(spark, folder, suffix, itemsize * block_tokens)
    return _build_document_spans(
        materialize(blocks_df.mapInArrow(scan_blocks, _BLOCK_SUMMARY_SCHEMA))
    )


def _blocks(
    spark: SparkSession, folder: str, suffix: str, block_bytes: int
) -> DataFrame:
    files_df = list_folder(spark, folder, recursive=True)
    blocks_df = files_df.filter(
        F.col("path").endswith(suffix) & (F.col("size_bytes") > 0)
    ).select(
        relative_to(F.col("path"), folder).alias("file"),
        F.col("size_bytes").alias("bytes"),
        F.explode(F.expr(f"sequence(0, (size_bytes - 1) div {block_bytes})")).alias(
            "block"
        ),
    )
    num_partitions = max(
        blocks_df.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return blocks_df.repartition(num_partitions, "file", "block")


def _build_document_spans(summaries_df: DataFrame) -> DataFrame:
    prefix_df = prefix_scan(
        summaries_df.select("file", "block", "found", "last"),
        ["file"],
        "block",
        F.expr(f"block div {_BLOCKS_PER_STRETCH}"),
        sums={"ended_before": "found"},
        maxima={"open_since": "last"},
    )

    def build_span(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), "open_since", F.lit(0))
        return F.struct(
            (F.col("ended_before") + index).alias("document"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (~F.col("cut_off") | (end < F.col("last"))).alias("terminated"),
        )

    blocks_df = summaries_df.join(prefix_df.drop("found", "last"), ["file", "block"])
    return blocks_df.select("file", F.inline(F.transform("ends", build_span)))
