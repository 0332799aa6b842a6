"""Send prompts to a language model with retries, rate limiting and bounded concurrency."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataproof.functions.replies import FAILED, FAILURE_MARKER, RETRY_MARKER

GENERATED = "generated"

_RESPONSE_DDL = "attempts int, status string, response string, error string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("attempts", pa.int32()),
        *((name, pa.string()) for name in ("status", "response", "error")),
    ]
)


@dataclass(frozen=True)
class ModelRequest:
    """A single model call. `attempt` starts at 1, and `context` holds the row's other columns."""

    prompt: str
    attempt: int
    context: Mapping[str, Any]


ModelClient = Callable[[ModelRequest], str | None]


@dataclass(frozen=True)
class Model:
    """Connection, retry and rate limit settings for a model.

    `connect` runs once per task. `requests_per_commit` bounds the work an interrupted job can lose.
    Set it or `max_concurrent_calls` to None for no limit.
    """

    connect: Callable[[], ModelClient]
    max_attempts: int = 3
    seconds_between_attempts: float = 2
    seconds_between_requests: float = 1
    max_concurrent_calls: int | None = 8
    requests_per_commit: int | None = 500


def generate(
    requests: DataFrame,
    model: Model,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Call the model, replacing `prompt` with `attempts`, `status`, `response` and last `error`.

    A request is retried after an exception, an empty reply or a transient error. It ends as
    'generated' or 'failed' without affecting other requests. Null prompts are not sent and get a
    null status. Each task makes one call at a time, so the partition count limits concurrency. If
    a row represents several prompts, `expand` produces them after repartitioning.

    Every action on the result calls the model again, so write it out, preferably with
    `process_pending`.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = _ModelCaller(model)
        for batch in batches:
            context_batch, prompts = batch.drop_columns("prompt"), enumerate(
                batch["prompt"]
            )
            responses = [
                caller.ask(prompt.as_py(), _LazyRow(context_batch, i))
                for i, prompt in prompts
            ]
            response_batch = pa.RecordBatch.from_pylist(
                responses, _RESPONSE_ARROW_SCHEMA
            )
            yield pa.record_batch(
                context_batch.columns + response_batch.columns,
                context_batch.column_names + _RESPONSE_ARROW_SCHEMA.names,
            )

    def run_inference(df: DataFrame) -> DataFrame:
        limit = model.max_concurrent_calls
        partitioned = df.repartition(limit) if limit else df.hint("rebalance")
        partitioned = expand(partitioned) if expand else partitioned
        schema = StructType(
            [*partitioned.drop("prompt").schema, *StructType.fromDDL(_RESPONSE_DDL)]
        )
        return partitioned.mapInArrow(process_batches, schema)

    if expand:
        return run_inference(requests)
    skipped = (
        requests.filter("prompt is null")
        .drop("prompt")
        .withColumn("attempts", F.lit(0))
    )
    return run_inference(requests.dropna(subset="prompt")).unionByName(
        skipped, allowMissingColumns=True
    )


class _LazyRow(Mapping[str, Any]):
    """A view of one Arrow batch row that converts values to Python objects only on access."""

    def __init__(self, batch: pa.RecordBatch, row_idx: int) -> None:
        self._batch, self._at = batch, row_idx

    def __getitem__(self, name: str) -> Any:
        return self._batch[name][self._at].as_py()

    def __iter__(self) -> Iterator[str]:
        return iter(self._batch.column_names)

    def __len__(self) -> int:
        return self._batch.num_columns


class _ModelCaller:
    """A per-task client wrapper that connects lazily on the first prompt."""

    def __init__(self, model: Model) -> None:
        self._model = model
        self._client: ModelClient | None = None

    def ask(self, prompt: str, context: Mapping[str, Any]) -> dict[str, Any]:
        if self._client is None:
            self._client = self._model.connect()
        else:
            _wait(self._model.seconds_between_requests)
        for attempt in range(1, self._model.max_attempts + 1):
            if attempt > 1:
                _wait(self._model.seconds_between_attempts)
            reply = self._reply(ModelRequest(prompt, attempt, context))
            if not reply or RETRY_MARKER in reply:
                continue
            if f"\n{FAILURE_MARKER}" in f"\n{reply}":
                break
            return {"attempts": attempt, "status": GENERATED, "response": reply}
        return {
            "attempts": attempt,
            "status": FAILED,
            "error": reply or "The reply was empty.",
        }

    def _reply(self, request: ModelRequest) -> str:
        try:
            return (self._client(request) or "").rstrip("\n")
        except Exception as error:
            return f"{RETRY_MARKER} {error!r}"


def _wait(seconds: float) -> None:
    if seconds:
        time.sleep(seconds)
