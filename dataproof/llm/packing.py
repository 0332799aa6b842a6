"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each task tokenizes and packs its documents in a streaming pass, so no shuffle is needed.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.functions.values import quoted
from dataproof.llm.support.arrays import lengths_to_offsets, parent_indices, to_binary
from dataproof.llm.support.tasks import as_text_column, slice_text_batches
from dataproof.llm.tokenization import TokenizerConfig

_IDS_PER_BATCH = 1 << 20
_NO_WINDOW = 1 << 29


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at `start`."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder."""
        head = self._replace(ids=self.ids[:length])
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    capacity: int = 2_048,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_open: int = 4_096,
    top_up: bool = True,
) -> DataFrame:
    """Tokenize documents, append EOS to each, and pack them into sequences of `capacity` tokens.

    Returns one row per piece with the id, `start` (token offset in its document), `length`,
    `doc_tokens`, `sequence_id` (unique, not consecutive), `offset` in that sequence, and `ids` as
    little-endian uint32 values. A long document fills whole sequences, and its remainder is packed.

    A task flushes its partial sequences when its input ends or `max_open` are open. With `top_up`,
    it first splits the least full sequences to fill the others, so at most one per flush needs
    padding. Otherwise, a document that fits in one sequence is never split.

    Packing depends on partitioning but not on row order within a partition, so task retries are
    deterministic. A null text is treated as empty and yields only the EOS token. Duplicate rows and
    null ids are packed like any others. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    get_encoder = tokenizer_config.for_tasks(docs.sparkSession)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            for doc_id, token_ids in zip(
                batch["id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield Piece(doc_id, len(token_ids), 0, token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        next_sequence_id = first_batch["row"][0].as_py()
        windows = pack_pieces(
            tokenize_batches(chain([first_batch], batches)), capacity, max_open, top_up
        )
        while closed_windows := list(
            islice(windows, max(_IDS_PER_BATCH // capacity, 1))
        ):
            yield _to_record_batch(
                closed_windows, next_sequence_id, first_batch["id"].type
            )
            next_sequence_id += len(closed_windows)

    input_df = docs.select(quoted(id_column).alias("id"), as_text_column(text_column))
    metadata_ddl = (
        "start long, length long, doc_tokens long, sequence_id long, offset long"
    )
    return (
        input_df.sortWithinPartitions("id", "text")
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(
            pack_partition,
            f"{input_df.select('id').schema.toDDL()}, {metadata_ddl}, ids binary",
        )
        .withColumnRenamed("id", id_column)
    )


def build_padded_sequences(
    pieces_df: DataFrame, capacity: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into one row per `sequence_id`, with the pieces' `offsets`, their total
    `length`, and `ids` padded to `capacity` tokens."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.col("pieces.offset").alias("offsets"),
            "length",
            F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        )
    )


def pack_pieces(
    pieces: Iterable[Piece], capacity: int, max_open: int, top_up: bool
) -> Iterator[Window]:
    """Pack a stream of pieces into windows, yielding each window as soon as it is closed."""
    levels = _FillLevels(capacity)
    for piece in pieces:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        # Copy the slice so an open window does not keep the whole batch's token ids in memory.
        if full_window := levels.place(piece._replace(ids=piece.ids.copy())):
            yield full_window
        if levels.open_count >= max_open:
            yield from levels.close(top_up)
            levels = _FillLevels(capacity)
    yield from levels.close(top_up)


class _FillLevels:
    """Open windows by fill level, with the sum-of-squares cost of adding or removing one per level.

    Empty and full windows are excluded, so leaving level 0 and entering the last level cost nothing.
    """

    def __init__(self, capacity: int) -> None:
        self.open_count = 0
        self._capacity = capacity
        self._windows: dict[int, list[Window]] = defaultdict(list)
        self._entering = np.ones(capacity + 1, np.int32)
        self._leaving = np.full(capacity + 1, _NO_WINDOW, np.int32)
        self._entering[capacity] = self._leaving[0] = 0

    def place(self, piece: Piece) -> Window | None:
        """Add a piece at the lowest-cost level (fullest on ties) and return its window if full."""
        size = len(piece.ids)
        costs = self._leaving[: self._capacity - size + 1] + self._entering[size:]
        level = self._capacity - size - int(costs[::-1].argmin())
        window = [piece]
        if level:
            window = self._windows[level].pop() + window
            self._recount(level, -1)
        if level + size == self._capacity:
            return window
        self._windows[level + size].append(window)
        self._recount(level + size, 1)
        return None

    def close(self, top_up: bool) -> Iterator[Window]:
        """Yield all open windows, fullest first. With `top_up`, fill them from the least full."""
        levels = sorted(self._windows, reverse=True)
        windows = deque(window for level in levels for window in self._windows[level])
        while windows:
            window = windows.popleft()
            free_space = self._capacity - sum(len(piece.ids) for piece in window)
            while top_up and free_space and windows:
                head, remainder = windows[-1].pop().cut(free_space)
                window.append(head)
                free_space -= len(head.ids)
                if len(remainder.ids):
                    windows[-1].append(remainder)
                elif not windows[-1]:
                    windows.pop()
            yield window

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._windows[level])
        self._entering[level] = 2 * count + 1
        self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW
        self.open_count += delta


def _to_record_batch(
    windows: list[Window], first_sequence_id: int, id_type: pa.DataType
) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, token_ids = zip(*chain.from_iterable(windows))
    counts = np.array([len(window) for window in windows])
    window_idx = parent_indices(counts)
    offsets = lengths_to_offsets(np.array([len(ids) for ids in token_ids]))
    return pa.record_batch(
        {
            "id": pa.array(doc_ids, id_type),
            "start": starts,
            "length": np.diff(offsets),
            "doc_tokens": doc_tokens,
            "sequence_id": first_sequence_id + window_idx,
            "offset": offsets[:-1] - offsets[lengths_to_offsets(counts)[window_idx]],
            "ids": to_binary(np.concatenate(token_ids), offsets),
        }
    )
