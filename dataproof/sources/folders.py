"""Distributed listing, reading and writing of document folders.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore,
so they are unsuitable for jobs that must account for every document. The folder must be
accessible from all executors.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.paths import folder_prefix
from dataproof.sources.filesystem import exists, make_folder, qualified_uri
from dataproof.sources.workspace import checkpoint

_ENTRY_SCHEMA = pa.schema(
    [
        ("relative", pa.string()),
        ("is_folder", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 768
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_ARROW_BATCH = 32


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Return the `path`, `size_bytes` and `modified_at` of each file in `folder`, which must exist.

    Recursive listing is breadth-first, with each level listed in parallel.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    uri = qualified_uri(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = connect(uri)
        folders = (
            root + name for batch in batches for name in batch["relative"].to_pylist()
        )
        entries = (
            {
                "relative": entry.path.removeprefix(root),
                "is_folder": entry.type == FileType.Directory,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }
            for path in folders
            for entry in _entries(fs, path)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    def list_level(folders_df: DataFrame) -> DataFrame:
        schema = (
            "relative string, is_folder boolean, size_bytes long, modified_at timestamp"
        )
        return checkpoint(folders_df.mapInArrow(list_entries, schema))

    entries_df = level_df = list_level(
        spark.range(1, numPartitions=1).select(F.lit("").alias("relative"))
    )
    while (
        recursive
        and not (
            folders_df := level_df.filter("is_folder").select("relative")
        ).isEmpty()
    ):
        level_df = list_level(_repartition_for_io(folders_df))
        entries_df = entries_df.unionByName(level_df)
    path = F.concat(F.lit(folder_prefix(folder)), "relative").alias("path")
    return entries_df.filter(~F.col("is_folder")).select(
        path, "size_bytes", "modified_at"
    )


def read_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add a binary `data` column of file contents to the output of `list_folder(folder)`."""
    uri = qualified_uri(listing_df.sparkSession, folder)
    prefix = folder_prefix(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = connect(uri)

        def read_bytes(path: str) -> bytes:
            with fs.open_input_stream(root + path.removeprefix(prefix), None) as file:
                return file.read()

        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_ARROW_BATCH):
                chunk = batch.slice(start, _FILES_PER_ARROW_BATCH)
                data = [read_bytes(path) for path in chunk["path"].to_pylist()]
                yield chunk.append_column("data", pa.array(data, pa.binary()))

    schema = listing_df.withColumn("data", F.lit(None).cast("binary")).schema
    return _repartition_for_io(listing_df).mapInArrow(read_partition, schema)


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's `data` to its `relative` path under `folder`.

    Paths must satisfy `is_valid_relative_path`. Each file is written under a temporary name and
    renamed once complete, so task retries are safe.
    """
    make_folder(files_df.sparkSession, folder)
    uri = qualified_uri(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = connect(uri)
        for batch in batches:
            for relative_path, data in zip(
                batch["relative"].to_pylist(), batch["data"], strict=True
            ):
                parent = posixpath.dirname(root + relative_path)
                temp_path = f"{parent}/.{uuid.uuid4().hex}.partial"
                fs.create_dir(parent)
                with fs.open_output_stream(temp_path, None) as file:
                    file.write(data.as_buffer())
                fs.move(temp_path, root + relative_path)
            yield batch.select(["relative"])

    relative_path = F.col("relative")
    path_error = F.raise_error(
        F.concat(F.lit("Cannot store a file as "), relative_path)
    )
    validated_df = files_df.select(
        F.when(is_valid_relative_path(relative_path), relative_path)
        .otherwise(path_error)
        .alias("relative"),
        "data",
    )
    validated_df.mapInArrow(write_partition, "relative string").write.format(
        "noop"
    ).mode("append").save()


def is_valid_relative_path(path: Column) -> Column:
    """Return whether a relative path stays inside its folder and meets filesystem naming limits."""

    def is_valid_segment(segment: Column) -> Column:
        return ~segment.isin("", ".", "..") & (
            F.octet_length(segment) <= _MAX_NAME_BYTES
        )

    return (
        F.forall(F.split(path, "/"), is_valid_segment)
        & (F.octet_length(path) <= _MAX_PATH_BYTES)
        & ~path.contains("\0")
    )


def connect(uri: str) -> tuple[FileSystem, str]:
    """Return a folder's filesystem and path prefix, mapping Hadoop's s3a scheme to Arrow's s3."""
    fs, root = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs, folder_prefix(root)


def _entries(fs: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's entries. Local mounts are scanned lazily; Arrow lists others all at once."""
    if isinstance(fs, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (fs.get_file_info(entry.path) for entry in entries)
    else:
        yield from fs.get_file_info(FileSelector(folder))


def _repartition_for_io(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, since rows are tiny but each one triggers I/O."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
