"""Select a model for each task type or request based on quality, cost and latency."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.text import words
from dataproof.sources.sinks import replace_table
from dataproof.sources.workspace import cached

MAX_CANDIDATES = 1_000

# Features are hashed into this many buckets, so none are dropped.
_NUM_FEATURES = 1 << 16
# Regularization: shrink each coefficient as if this many extra calls had shown no effect.
_PRIOR_CALLS = 3.0


@dataclass(frozen=True)
class ScoringWeights:
    """Score weights per unit of quality, microdollar of cost and millisecond of latency."""

    quality: float = 1.0
    cost: float = 1 / 100_000
    latency: float = 1 / 50_000

    def score(self, quality: Column, cost_micros: Column, latency_ms: Column) -> Column:
        """Return weighted quality minus the cost and latency penalties."""
        return (
            self.quality * quality - self.cost * cost_micros - self.latency * latency_ms
        )


DEFAULT_WEIGHTS = ScoringWeights()


def best_model_per_task(
    calls: DataFrame, weights: ScoringWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the model with the highest mean score for each task, along with its metrics.

    Calls with missing metrics are ignored. Scores are compared to nine decimal places so that
    summation order cannot affect the result. Ties go to the model whose name sorts first.
    """
    means = [F.avg("quality"), F.avg("cost_micros"), F.avg("latency_ms")]
    scored = (
        _filter_rated_calls(calls)
        .dropna(subset=["task", "cost_micros", "latency_ms"])
        .groupBy("task", "model")
        .agg(
            F.count("*").alias("scored_calls"),
            means[0].alias("mean_quality"),
            means[1].alias("mean_cost_micros"),
            means[2].alias("mean_latency_ms"),
            weights.score(*means).alias("score"),
        )
    )
    sort_key = F.struct(-F.col("score").cast("decimal(38,9)"), "model")
    best = F.min_by(F.struct(*scored.drop("task").columns), sort_key)
    return (
        scored.groupBy("task")
        .agg(best.alias("best"), F.count("*").alias("candidates"))
        .select("task", "best.*", "candidates")
    )


def train_router(calls: DataFrame, router_dir: str) -> None:
    """Train a response quality predictor on the rated `calls` and save it under `router_dir`.

    The predictor is a ridge regression on the task, prompt tokens and prompt length, each alone
    and crossed with the model. This captures both request difficulty and model-specific strengths.
    """
    rated_calls = _filter_rated_calls(calls)
    candidates = rated_calls.groupBy("model").agg(
        F.count("*").alias("calls"),
        F.coalesce(F.avg("cost_micros"), F.lit(0.0)).alias("cost_micros"),
        F.coalesce(F.avg("latency_ms"), F.lit(0.0)).alias("latency_ms"),
    )
    num_examples = (
        replace_table(candidates, f"{router_dir}/candidates")
        .agg(F.sum("calls"))
        .first()[0]
    )
    if not num_examples:
        return
    stages = [
        HashingTF(inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES),
        LinearRegression(
            labelCol="quality",
            solver="l-bfgs",
            tol=1e-4,
            regParam=_PRIOR_CALLS / num_examples,
            standardization=False,
        ),
    ]
    featurized = rated_calls.withColumn("request", _request_features())
    with cached(
        featurized.select(_call_features().alias("traits"), "quality")
    ) as training_data:
        Pipeline(stages=stages).fit(training_data).write().overwrite().save(
            f"{router_dir}/predictor"
        )


def route_requests(
    requests: DataFrame,
    id_column: str,
    router_dir: str,
    weights: ScoringWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return `predicted_quality` and `chosen` per request and `candidate` of the saved router."""
    candidates = requests.sparkSession.read.parquet(f"{router_dir}/candidates").drop(
        "calls"
    )
    request_candidates = requests.select(
        id_column, _request_features().alias("request")
    ).select("*", F.inline(_as_literal(candidates)))
    if candidates.isEmpty():
        predictions = request_candidates.withColumn("prediction", F.lit(0.0))
    else:
        predictor = PipelineModel.load(f"{router_dir}/predictor")
        predictions = predictor.transform(
            request_candidates.withColumn("traits", _call_features())
        )
    quality = F.greatest(F.least("prediction", F.lit(1.0)), F.lit(0.0))
    scored_candidate = F.struct(
        (-weights.score(quality, F.col("cost_micros"), F.col("latency_ms"))).alias(
            "loss"
        ),
        F.col("model").alias("candidate"),
        quality.alias("predicted_quality"),
    )
    return (
        predictions.groupBy(id_column)
        .agg(F.sort_array(F.collect_list(scored_candidate)).alias("offers"))
        .select(id_column, F.posexplode("offers").alias("place", "offer"))
        .select(
            id_column,
            "offer.candidate",
            "offer.predicted_quality",
            (F.col("place") == 0).alias("chosen"),
        )
    )


def _filter_rated_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("quality").between(0, 1))


def _request_features() -> Column:
    length_bucket = F.floor(F.log2(F.length("prompt") + 1)).cast("string")
    return F.concat(
        F.array(
            F.concat_ws("=", F.lit("task"), "task"),
            F.concat(F.lit("length="), length_bucket),
        ),
        F.array_distinct(words(F.col("prompt"))),
    )


def _call_features() -> Column:
    model = F.concat(F.lit("model="), "model")
    feature_crosses = F.transform(
        "request", lambda feature: F.concat_ws(" ", model, feature)
    )
    return F.concat(F.array(model), "request", feature_crosses)


def _as_literal(candidates: DataFrame) -> Column:
    rows = candidates.take(MAX_CANDIDATES + 1)
    if len(rows) > MAX_CANDIDATES:
        raise ValueError(f"A router chooses between at most {MAX_CANDIDATES} models.")
    array = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return array.cast(f"array<{candidates.schema.simpleString()}>")
