"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
stages but the last are filters that pass every column through unchanged, including extra ones.
Each stage fits any model it needs on its own input, processes texts of any length without
truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.llm.decontamination import drop_contaminated
from dataproof.llm.jaccard_join import drop_near_duplicates
from dataproof.llm.jobs import MIN_QUALITY, default_encoding
from dataproof.llm.language_id import fit_language_identifier
from dataproof.llm.packing import pack_documents
from dataproof.llm.quality import fit_quality_classifier
from dataproof.llm.support.scratch import materialize, scratch_tables
from dataproof.sources.tables import read_as_stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are low quality, null or have no words. Identical texts score the same."""
    return docs.filter(fit_quality_classifier(docs).score(F.col("text")) >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in `lang`.

    Rows without a `lang` label are excluded from training but are still classified by their text.
    """
    return docs.filter(
        ~fit_language_identifier(docs).identify(F.col("text"))["rejected"]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest id in each group.

    Texts without words never match other texts. A null id is kept only if its group has no
    non-null id.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_as_stored(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks, packed into 2,048-token sequences. Null counts as empty."""
    return pack_documents(docs, default_encoding()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing to Parquet between stages."""
    docs = read_as_stored(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(docs) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
