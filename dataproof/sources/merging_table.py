"""Merge-on-read tables: loads are appended, so upsert cost is proportional to batch size."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dataproof.sources.filesystem import entries, folder_size_bytes, touch
from dataproof.sources.sinks import MARKERS_FOLDER, replace_table

_PARTS_PER_COMPACTION = 8


class _TableState(NamedTuple):
    version: int
    parts: list[int]
    load_id: str | None


@dataclass(frozen=True)
class MergingTable:
    """A merge-on-read table stored as Parquet folders, called parts.

    `merge` reduces the data to one row per key and must be commutative and associative.

    Each load writes a new part and commits it with a marker listing all active parts, so an
    interrupted load has no effect. Once the oldest of eight or more recent parts is no larger than
    the rest combined, they are compacted into one and later loads can reuse their folders. Part
    count and write amplification therefore grow logarithmically with table size. Concurrent writers
    are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._state().parts
        return self.merge(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def read_unmerged(self) -> DataFrame:
        """Return the stored rows unmerged, so callers can filter before merging."""
        return self._read(self._state().parts)

    def was_last(self, load_id: int | str) -> bool:
        """Return whether `load_id` is the last committed load, the only one a stream can replay."""
        return self._state().load_id == str(load_id)

    def upsert(self, changes_df: DataFrame, load_id: int | str | None = None) -> None:
        """Upsert `changes_df`. Pass a `load_id` for safe retries if `merge` is not idempotent."""
        if load_id is not None and self.was_last(load_id):
            return
        state = self._state()
        state = self._add(
            changes_df, _TableState(state.version + 1, state.parts, str(load_id))
        )
        if len(state.parts) < _PARTS_PER_COMPACTION:
            return
        sizes = [
            folder_size_bytes(self.spark, self._folder(part)) for part in state.parts
        ]
        for start in range(len(sizes) - _PARTS_PER_COMPACTION + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                base_state = _TableState(
                    state.version + 1, state.parts[:start], state.load_id
                )
                self._add(self._read(state.parts[start:]), base_state)
                return

    def _add(self, df: DataFrame, base_state: _TableState) -> _TableState:
        active_parts = self._state().parts
        part = next(part_id for part_id in count() if part_id not in active_parts)
        replace_table(self.merge(df).select(*self.schema.names), self._folder(part))
        state = base_state._replace(parts=[*base_state.parts, part])
        marker = f"{state.version}_{'-'.join(map(str, state.parts))}_{state.load_id}"
        touch(self.spark, f"{self._folder(part)}/{MARKERS_FOLDER}/{marker}")
        return state

    def _state(self) -> _TableState:
        states = [_TableState(0, [], None)]
        for folder in entries(self.spark, self.path):
            for marker in entries(self.spark, f"{self.path}/{folder}/{MARKERS_FOLDER}"):
                version, parts, load_id = marker.split("_", 2)
                states.append(
                    _TableState(int(version), [*map(int, parts.split("-"))], load_id)
                )
        return max(states)

    def _read(self, parts: list[int]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))

    def _folder(self, part: int) -> str:
        return f"{self.path}/part_{part}"
