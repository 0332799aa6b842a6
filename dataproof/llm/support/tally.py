"""Count hashed keys, such as n-grams, across a corpus and join the counts back to the texts.

This is a grouped count and a join, packed to shuffle about nine bytes per key. Texts are stored as
compressed blocks. Each block sends its distinct keys and partial counts to the reducer (`owner`)
for each hash range. The reducer sums them and responds in request order, so the keys need not be
shuffled back. A hot key reaches its reducer once per block, and there are as many reducers as
blocks, so each handles about one block's worth of keys regardless of corpus size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.llm.support.arrays import from_binary, run_offsets, to_binary
from dataproof.llm.support.scratch import StageFn
from dataproof.llm.support.tasks import slice_text_batches

# Returns a block's distinct unsigned 64-bit keys in ascending order, and their partial counts.
CountFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

BLOCK_BYTES = 4 << 20

# Counts are encoded as one byte. This sentinel means the actual count is in the `large` column.
_ESCAPE = 255


@dataclass(frozen=True)
class KeyCounts:
    """Corpus-wide counts for one kind of key, stored as reducer responses."""

    answers: DataFrame

    def distinct_and_total(self) -> tuple[int, int]:
        """Return the number of distinct keys with a nonzero count, and the sum of their counts."""
        distinct, total = self.answers.agg(
            F.sum("distinct_keys"), F.sum("total")
        ).first()
        return distinct or 0, total or 0


class BlockedCorpus:
    """Rows with a `text` column, stored as blocks.

    A task needs about fifty times `block_bytes` of memory. Larger blocks produce fewer, longer
    messages; the worst case is one per distinct key in a block, as in a regular join.
    """

    def __init__(
        self, df: DataFrame, stage: StageFn, block_bytes: int = BLOCK_BYTES
    ) -> None:
        self._stage = stage
        self._blocks = stage(_as_blocks(df, block_bytes))
        self._owners = max(self._blocks.count(), 1)

    def tally(self, count_fn: CountFn) -> KeyCounts:
        """Sum the partial counts of all blocks by key."""
        return KeyCounts(
            self._stage(_aggregate_counts(self._blocks, count_fn, self._owners))
        )

    def map_with(
        self,
        key_counts: Sequence[KeyCounts],
        map_fn: Callable[[pa.RecordBatch, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `map_fn` to each block and its keys' corpus totals from each of `key_counts`."""
        indices = range(len(key_counts))

        def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("owner")
            totals = [
                _decode_counts(responses.filter(pc.equal(responses["tally"], i)))
                for i in indices
            ]
            return map_fn(_deserialize_block(block["payload"][0]), totals)

        response_dfs = (
            counts.answers.select(
                "block", "owner", "small", "large", F.lit(i).alias("tally")
            )
            for i, counts in enumerate(key_counts)
        )
        responses = reduce(DataFrame.union, response_dfs).groupBy("block")
        return (
            self._blocks.groupBy("block")
            .cogroup(responses)
            .applyInArrow(map_block, schema)
        )


def _as_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for block in slice_text_batches(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            yield pa.record_batch({"payload": [sink.getvalue().to_pybytes()]})

    blocks_df = df.mapInArrow(serialize_blocks, "payload binary")
    return blocks_df.withColumn("block", F.monotonically_increasing_id())


def _deserialize_block(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()


def _aggregate_counts(
    blocks_df: DataFrame, count_fn: CountFn, num_reducers: int
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch["block"], batch["payload"]):
                keys, counts = count_fn(_deserialize_block(payload))
                reducer_ids = ((keys >> 32) * np.uint64(num_reducers) >> 32).view(
                    np.int64
                )
                offsets = run_offsets(reducer_ids)
                routing = {
                    "owner": reducer_ids[offsets[:-1]],
                    "block": pa.repeat(block, len(offsets) - 1),
                }
                yield pa.record_batch(
                    {
                        **routing,
                        **_encode(counts, offsets),
                        "keys": to_binary(keys, offsets),
                    }
                )

    def reduce_counts(requests: pa.Table) -> pa.Table:
        """Sum counts by key. The first response also carries the reducer's summary statistics."""
        keys, offsets = from_binary(requests["keys"], np.uint64)
        inverse = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(inverse, _decode_counts(requests)).astype(np.int64)
        routing = {"owner": requests["owner"], "block": requests["block"]}
        is_first = np.arange(len(requests)) == 0
        summary = {
            "distinct_keys": is_first * np.count_nonzero(totals),
            "total": is_first * totals.sum(),
        }
        return pa.table({**routing, **_encode(totals[inverse], offsets), **summary})

    message_schema = "owner long, block long, small binary, large binary"
    requests = blocks_df.mapInArrow(
        build_requests, f"{message_schema}, keys binary"
    ).groupBy("owner")
    return requests.applyInArrow(
        reduce_counts, f"{message_schema}, distinct_keys long, total long"
    )


def _encode(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow = np.flatnonzero(counts >= _ESCAPE)
    return {
        "small": to_binary(np.minimum(counts, _ESCAPE).astype(np.uint8), offsets),
        "large": to_binary(
            counts[overflow].astype(np.int64), np.searchsorted(overflow, offsets)
        ),
    }


def _decode_counts(messages: pa.Table) -> np.ndarray:
    counts = from_binary(messages["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _ESCAPE] = from_binary(messages["large"], np.int64)[0]
    return counts
