"""Extract topics, named entities and a key sentence from each text using corpus statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.sources.workspace import stage

_WORD_PATTERN = r"\p{L}{2,}"
# Mid-sentence words are matched with their leading space.
_WORD_IN_CONTEXT_PATTERN = rf"(?:(?<=[\p{{L}},;]) )?{_WORD_PATTERN}"
_CAPITALIZED_PATTERN = r"\p{Lu}\p{Ll}"
_SENTENCE_PATTERN = r"\S[^.!?\n]*[.!?]?"
_TEXT_BYTES_PER_TASK = 16 << 20
_BROADCAST_WORDS = 500_000


def extract_annotations(
    narratives: DataFrame, id_column: str, topic_count: int = 5
) -> DataFrame:
    """Add `topics`, `entities` and a `summary` to each narrative; null if `text` has no words.

    Topics are the words with the highest TF-IDF that appear in at least one other text. Entities
    are the text's capitalized words that are usually capitalized mid-sentence across the corpus.
    The summary is the first sentence with the most topics.

    The partition count scales with the total text size to keep memory per task bounded.
    """
    num_docs, total_bytes = narratives.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    cores = narratives.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * (total_bytes // (cores * _TEXT_BYTES_PER_TASK) + 1)
    # Repartition before exploding, while the data is smaller, so the word count needs no shuffle.
    by_id = narratives.repartition(num_partitions, id_column)
    tf_idf = (1 + F.log("count")) * F.log((num_docs + 1) / F.col("texts"))
    topic = F.when(F.col("texts") > 1, F.struct(-tf_idf, "word"))
    annotations = (
        _with_word_statistics(stage(_count_mentions(by_id, id_column)), num_partitions)
        .repartition(num_partitions, id_column)
        .groupBy(id_column)
        .agg(
            F.slice(F.sort_array(F.collect_list(topic)), 1, topic_count)["word"].alias(
                "topics"
            ),
            F.sort_array(F.collect_list(F.when(F.col("is_name"), F.col("name")))).alias(
                "entities"
            ),
        )
    )
    return by_id.join(annotations, id_column, "left").withColumn(
        "summary", _key_sentence()
    )


def _with_word_statistics(mentions: DataFrame, num_partitions: int) -> DataFrame:
    """Add each word's document frequency (`texts`) and proper-noun flag (`is_name`).

    At most n words can each account for more than 1/n of all mentions. Broadcasting those words
    removes the hot keys from the shuffle join on the remaining mentions.
    """
    vocabulary = stage(
        mentions.groupBy("word").agg(
            F.count("*").alias("texts"), (F.sum("votes_for_name") > 0).alias("is_name")
        )
    )
    is_frequent = F.col("texts") > mentions.count() / _BROADCAST_WORDS
    frequent_words = F.broadcast(vocabulary.filter(is_frequent))
    rare_words = vocabulary.filter(~is_frequent).repartition(num_partitions, "word")
    rare_mentions = mentions.join(frequent_words, "word", "anti").repartition(
        num_partitions, "word"
    )
    return mentions.join(frequent_words, "word").unionByName(
        rare_mentions.join(rare_words, "word")
    )


def _count_mentions(narratives: DataFrame, id_column: str) -> DataFrame:
    """For each text and lowercased `word`, return its `count`, its capitalized form (`name`) and
    its capitalized minus uncapitalized mid-sentence occurrences (`votes_for_name`)."""
    tokens = F.regexp_extract_all("text", F.lit(_WORD_IN_CONTEXT_PATTERN), 0)
    is_mid_sentence = F.col("found").startswith(" ")
    token = F.ltrim("found")
    is_capitalized = token.rlike(f"^{_CAPITALIZED_PATTERN}")
    return (
        narratives.select(id_column, F.explode(tokens).alias("found"))
        .groupBy(id_column, F.lower(token).alias("word"))
        .agg(
            F.count("*").alias("count"),
            F.bool_or(is_capitalized).alias("capitalized"),
            F.sum(
                F.when(is_mid_sentence, F.when(is_capitalized, 1).otherwise(-1))
            ).alias("votes_for_name"),
        )
        .withColumn("name", F.when(F.col("capitalized"), F.initcap("word")))
    )


def _key_sentence() -> Column:
    def sort_key(sentence: Column, position: Column) -> Column:
        words = F.regexp_extract_all(F.lower(sentence), F.lit(_WORD_PATTERN), 0)
        num_topics = F.size(F.array_intersect(words, "topics"))
        return F.struct(-num_topics, position, sentence.alias("sentence"))

    best = F.array_min(
        F.transform(F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0), sort_key)
    )
    return F.when(F.col("topics").isNotNull(), best["sentence"])
