"""Store a corpus as one sharded array of token ids, with Elias-Fano encoded document boundaries.

A store is a folder accessible to all executors:

- `shards/<name>.ids` holds the token ids of whole documents as little-endian unsigned 16-bit
  integers, or 32-bit for a larger vocabulary.
- `shards/<name>.index` holds a header, that file's encoded boundaries, and the encoded document ids.
- `manifest` is a Parquet table listing the shards and their global `start` offsets.

The manifest is written last, and files it does not list are not part of the store. Each task
attempt uses unique file names, so failed and retried tasks are safe.
"""

import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.values import quoted
from dataproof.llm.elias_fano import EliasFano, encode_ascending
from dataproof.llm.support.arrays import bounded_slices, lengths_to_offsets, to_binary
from dataproof.llm.support.scratch import scratch_tables
from dataproof.llm.support.tasks import as_text_column, slice_text_batches
from dataproof.llm.tokenization import Encoder, TokenizerConfig
from dataproof.operators.skew import prefix_scan
from dataproof.sources.filesystem import exists, make_folder, qualified_uri
from dataproof.sources.folders import connect

# Magic bytes, bytes per token id, number of documents with a null id, and minimum document id.
_HEADER_FORMAT = "<4sBIq"
_MAGIC = b"EFT1"
_MANIFEST_SCHEMA = (
    "name string, n_docs long, n_tokens long, first_id long, last_id long"
)
_DOCS_PER_SELECT = 8_192
_IDS_PER_BATCH = 1 << 21


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_config: TokenizerConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 1 << 26,
) -> None:
    """Tokenize all texts, each terminated by the end id, into a new store sorted by integer id.

    A shard is closed once it reaches `shard_tokens`, and documents are never split. Null texts are
    treated as empty, and null ids sort first. Rows with duplicate ids are all stored, ordered by
    text hash, and a hot id is spread across tasks. An empty input produces a store with no shards.
    """
    spark = docs_df.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store.")
    make_folder(spark, f"{folder}/shards")
    uri = qualified_uri(spark, f"{folder}/shards")
    get_encoder = tokenizer_config.for_tasks(spark)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = connect(uri)
        slices = slice_text_batches(batches)
        for first_slice in slices:
            yield _write_shard(
                fs, root, chain([first_slice], slices), get_encoder(), shard_tokens
            )

    # The order of identical rows is irrelevant, so the source partition id can serve as a salt.
    sorted_df = (
        docs_df.select(
            quoted(id_column).cast("long").alias("id"), as_text_column(text_column)
        )
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange("id", "text_hash", "origin")
        .sortWithinPartitions("id", "text_hash")
    )
    with scratch_tables(docs_df) as stage:
        shards_df = sorted_df.mapInArrow(write_shards, _MANIFEST_SCHEMA).withColumns(
            {"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
        manifest_df = prefix_scan(
            stage(shards_df), [], "place", F.col("task"), {"start": "n_tokens"}
        )
        manifest_df.drop("task", "place").write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the documents in a store, optionally filtered to the inclusive `id_range`.

    Returns `doc_id`, `start` (global token offset), `n_tokens`, and `ids` as little-endian unsigned
    32-bit integers. A range query reads only the shards and bytes it needs.
    """
    uri = qualified_uri(spark, f"{folder}/shards")
    shards_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    if id_range:
        min_id, max_id = id_range
        shards_df = shards_df.filter(
            (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = connect(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(fs, root + shard["name"], shard["start"], id_range)

    partitioned_df = shards_df.select("name", "start").repartitionByRange(
        max(shards_df.count(), 1), "start"
    )
    return partitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    fs: FileSystem,
    root: str,
    slices: Iterator[pa.RecordBatch],
    encoder: Encoder,
    shard_tokens: int,
) -> pa.RecordBatch:
    """Consume slices until the shard is full, and return its manifest row."""
    name = uuid.uuid4().hex
    doc_ids = []
    lengths = []
    num_tokens = 0
    with fs.open_output_stream(f"{root}{name}.ids", None) as file:
        for batch in slices:
            ids, offsets = encoder.encode(batch["text"])
            file.write(ids.astype(encoder.id_type))
            doc_ids.append(batch["id"].drop_null().to_numpy().copy())
            lengths.append(np.diff(offsets))
            if (num_tokens := num_tokens + len(ids)) >= shard_tokens:
                break
    non_null_ids = np.concatenate(doc_ids)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    num_docs = len(boundaries) - 1
    min_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with fs.open_output_stream(f"{root}{name}.index", None) as file:
        itemsize = encoder.id_type.itemsize
        file.write(
            struct.pack(
                _HEADER_FORMAT, _MAGIC, itemsize, num_docs - len(non_null_ids), min_id
            )
        )
        file.write(encode_ascending(boundaries))
        file.write(encode_ascending(non_null_ids - min_id))
    id_bounds = pa.array(
        non_null_ids[[0, -1]] if len(non_null_ids) else [None, None], pa.int64()
    )
    sizes = {"n_docs": [num_docs], "n_tokens": [num_tokens]}
    return pa.record_batch(
        {"name": [name], **sizes, "first_id": id_bounds[:1], "last_id": id_bounds[1:]}
    )


def _read_shard(
    fs: FileSystem, stem: str, start: int, id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    with fs.open_input_stream(f"{stem}.index", None) as file:
        index = file.read()
    magic, itemsize, null_count, min_id = struct.unpack_from(_HEADER_FORMAT, index)
    if magic != _MAGIC:
        raise ValueError(f"{stem}.index is no index of a token store.")
    boundaries = EliasFano(index, struct.calcsize(_HEADER_FORMAT))
    relative_ids = EliasFano(index, boundaries.end)
    first, stop = 0, len(boundaries) - 1
    if id_range:
        first = null_count + bisect_left(relative_ids, id_range[0] - min_id)
        stop = null_count + bisect_right(relative_ids, id_range[1] - min_id)

    def decode_doc_ids(doc_idx: np.ndarray) -> pa.Array:
        decoded = (
            relative_ids.select(doc_idx[doc_idx >= null_count] - null_count).view(
                np.int64
            )
            + min_id
        )
        return pa.concat_arrays(
            [pa.nulls(len(doc_idx) - len(decoded), pa.int64()), pa.array(decoded)]
        )

    with fs.open_input_file(f"{stem}.ids") as file:
        if file.size() != itemsize * boundaries[len(boundaries) - 1]:
            raise ValueError(
                f"{stem}.ids does not have the size that its index states."
            )
        for chunk_start in range(first, stop, _DOCS_PER_SELECT):
            doc_idx = np.arange(
                chunk_start, min(chunk_start + _DOCS_PER_SELECT, stop) + 1
            )
            offsets = boundaries.select(doc_idx).view(np.int64)
            for rows in bounded_slices(np.diff(offsets), _IDS_PER_BATCH):
                bounds = offsets[rows.start : rows.stop + 1]
                data = file.read_at(
                    itemsize * (bounds[-1] - bounds[0]), itemsize * bounds[0]
                )
                ids = to_binary(
                    np.frombuffer(data, f"<u{itemsize}").astype("<u4"),
                    bounds - bounds[0],
                )
                columns = [
                    decode_doc_ids(doc_idx[rows]),
                    start + bounds[:-1],
                    np.diff(bounds),
                    ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
