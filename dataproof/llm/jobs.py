"""Jobs that run the corpus operators on the `documents`, `benchmark` and `embeddings` tables.

Each job processes its full table and returns one row per document, vector or chunk. Large outputs,
such as token ids, are represented by a checksum.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.values import is_true
from dataproof.llm.decontamination import detect_contamination
from dataproof.llm.embedding_dedup import find_near_duplicate_vectors
from dataproof.llm.jaccard_join import SimilarityConfig, find_similar_groups
from dataproof.llm.language_id import identify_languages
from dataproof.llm.language_model import score_texts
from dataproof.llm.packing import pack_documents
from dataproof.llm.quality import fit_quality_classifier
from dataproof.llm.sharding import shuffle_into_shards, write_shards
from dataproof.llm.token_store import read_token_store, write_token_store
from dataproof.llm.tokenization import TokenizerConfig
from dataproof.plans.common import resolve_output_folder
from dataproof.sources.tables import read_as_stored

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
MIN_QUALITY = 0.5


def default_encoding(
    tokenizer_file: str | None = None, end_id: int = END_ID
) -> TokenizerConfig:
    """Return the config for `tokenizer_file`, or for the default tokenizer in `TOKENIZER_DIR`."""
    return TokenizerConfig(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), end_id
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count the words in each document that overlap with a passage of a benchmark item.

    `items_sha256` is a digest of the matched item ids, sorted as strings and joined by commas.
    """
    benchmark = read_as_stored(spark, data_dir, "benchmark")
    return detect_contamination(
        _read_documents(spark, data_dir), benchmark, window=window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label, and mark the lowest id in each as kept."""
    vectors = read_as_stored(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, within="label", threshold=threshold)


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score every document with an n-gram model trained on the corpus, holding out one seventh."""
    scores = score_texts(
        _read_documents(spark, data_dir), ~_is_held_out(7), order=order
    )
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), *scores.columns[2:]
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2_048,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack the tokenized documents into training sequences, and return each chunk's position."""
    tokenizer_config = default_encoding(tokenizer_file, end_id)
    return pack_documents(
        _read_documents(spark, data_dir), tokenizer_config, capacity
    ).select(
        "doc_id", "start", "length", _ids_crc32(), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the labels of three quarters of them."""
    docs = _read_documents(spark, data_dir)
    return identify_languages(docs, ~_is_held_out(4)).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents by word n-gram Jaccard similarity, and mark the lowest id in each as kept."""
    return find_similar_groups(
        _read_documents(spark, data_dir), similarity=SimilarityConfig(words, threshold)
    )


def document_quality(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Score each document's probability of being prose rather than junk, without using labels."""
    docs = _read_documents(spark, data_dir)
    scored = docs.select(
        "doc_id", fit_quality_classifier(docs).score(F.col("text")).alias("score")
    )
    return scored.withColumn("kept", F.col("score") >= min_score)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the tokenized documents to a new binary token store, and read its entries back."""
    store_path = f"{resolve_output_folder(spark, out_dir)}/tokens"
    write_token_store(
        _read_documents(spark, data_dir),
        store_path,
        default_encoding(tokenizer_file, end_id),
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 24,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the documents to new shards in random order, and read them back.

    `law` is the balancing strategy: equal row counts per shard. Assignments are not stable when the
    shard count grows, so `grown_shard` is null. `size` is the text's bytes plus eight for the id.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    sharded = shuffle_into_shards(
        _read_documents(spark, data_dir), shards, size, seed=seed
    )
    return write_shards(
        sharded, f"{resolve_output_folder(spark, out_dir)}/shards"
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_as_stored(spark, data_dir, "documents")


def _is_held_out(n_folds: int) -> Column:
    """Return a predicate that deterministically selects one fold by hashing the document id."""
    return is_true(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 2
    )


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")
