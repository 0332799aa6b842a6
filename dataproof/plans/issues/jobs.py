"""Jobs that ingest raw issue tracker API responses and detect duplicate issues."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.time import instant
from dataproof.operators.issues import ingest
from dataproof.operators.issues.ranking import rank_duplicate_candidates
from dataproof.operators.similarity import search
from dataproof.operators.similarity.encoders import Encoder, hashed_words, word_counts
from dataproof.operators.similarity.index import build_index
from dataproof.plans.common import CUTOFF, resolve_output_folder
from dataproof.sources.sinks import replace_table
from dataproof.sources.tables import read_table
from dataproof.sources.workspace import checkpoint

DUPLICATE_COSINE_THRESHOLD = 0.9
SIMILAR_COSINE_THRESHOLD = 0.7


def issue_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Upsert API responses into the current issues table in two batches, split at `cutoff`."""
    folder = resolve_output_folder(spark, out_dir)
    issues = ingest.issue_table(spark, f"{folder}/issues")
    responses = _read_responses(spark, data_dir)
    before_cutoff = F.col("fetched_at") < instant(cutoff)
    for batch_name, predicate in (
        ("earlier", before_cutoff),
        ("later", ~before_cutoff),
    ):
        batch = responses.filter(predicate)
        ingest.load_responses(
            batch, issues, f"{folder}/quarantine", batch_name, unique_names=True
        )
    return issues.read().drop("marked_duplicate_of")


def embed_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encode: Encoder = hashed_words,
) -> DataFrame:
    """Write a dense, unit-length embedding per issue and return its nonzero components."""
    issues = ingest.get_latest_issues(_read_responses(spark, data_dir))
    embeddings = replace_table(
        _embed_issues(issues, encode),
        f"{resolve_output_folder(spark, out_dir)}/embeddings",
    )
    components = embeddings.select(
        "issue_id", F.posexplode("embedding").alias("component", "weight")
    )
    return components.filter(F.col("weight") != 0)


def issue_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encode: Encoder = word_counts,
    threshold: float = DUPLICATE_COSINE_THRESHOLD,
) -> DataFrame:
    """Ingest and embed issues, then link each duplicate to its earliest match in the same repo."""
    folder = resolve_output_folder(spark, out_dir)
    issues = ingest.issue_table(spark, f"{folder}/issues")
    ingest.load_responses(
        _read_responses(spark, data_dir), issues, f"{folder}/quarantine", "all"
    )
    embeddings = replace_table(
        _embed_issues(issues.read(), encode), f"{folder}/embeddings"
    )
    links = search.find_earliest_duplicates(
        embeddings, "issue_id", threshold, scope="repo"
    )
    return replace_table(links.drop("embedding"), f"{folder}/duplicates")


def issue_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    encode: Encoder = word_counts,
    threshold: float = DUPLICATE_COSINE_THRESHOLD,
) -> DataFrame:
    """Group near-duplicate issues transitively within each repo, with the oldest as canonical."""
    embeddings = checkpoint(
        _embed_issues(
            ingest.get_latest_issues(_read_responses(spark, data_dir)), encode
        )
    )
    return search.find_duplicate_groups(embeddings, "issue_id", threshold, scope="repo")


def similar_issues(
    spark: SparkSession,
    data_dir: str,
    encode: Encoder = word_counts,
    threshold: float = SIMILAR_COSINE_THRESHOLD,
    count: int = 5,
) -> DataFrame:
    """Return each issue's nearest neighbours across all repos as duplicate candidates."""
    embeddings = _embed_issues(
        ingest.get_latest_issues(_read_responses(spark, data_dir)), encode
    )
    index = build_index(checkpoint(embeddings), "issue_id", threshold, miss_rate=0.02)
    return search.nearest_neighbours(index, count, threshold).withColumnsRenamed(
        {"id": "issue_id", "other": "similar_id"}
    )


def issue_duplicate_ranker(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, count: int = 5
) -> DataFrame:
    """Train on older issues' duplicate labels and rank candidate originals for new issues."""
    issues = ingest.get_latest_issues(_read_responses(spark, data_dir))
    return rank_duplicate_candidates(
        issues, F.col("fetched_at") >= instant(cutoff), count
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issue_responses")


def _embed_issues(issues: DataFrame, encode: Encoder) -> DataFrame:
    return issues.select(
        "issue_id", "repo", encode(ingest.issue_text()).alias("embedding")
    )
