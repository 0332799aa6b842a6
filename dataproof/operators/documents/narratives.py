"""Enrich free text with topics, entities and a summary, using a separate model agent for each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.text import fill_template
from dataproof.operators.incremental import process_pending
from dataproof.operators.models.generation import GENERATED, Model, generate

_NO_RESULTS_MARKER = "NONE"
_LIST_INSTRUCTION = f"one per line and nothing else, or {_NO_RESULTS_MARKER}"

AGENT_PROMPTS = {
    "topics": f"Name the main topics of this passage, {_LIST_INSTRUCTION}.\n\n{{passage}}",
    "entities": f"List the people, places and bodies in this passage, {_LIST_INSTRUCTION}.\n\n{{passage}}",
    "summary": "Sum up this passage in one sentence.\n\n{passage}",
}


def enrich(
    narratives: DataFrame,
    id_column: str,
    model: Model,
    replies_path: str,
    passage_length: int = 8_000,
    topic_count: int = 5,
) -> DataFrame:
    """Add `topics`, `entities`, `summary` and `failed_calls` for each narrative's `text`.

    Texts of any length are chunked into passages that fit in a prompt, and each passage is sent to
    every agent. Replies are cached by a hash of the passage and the prompts, so restarts skip
    completed passages, duplicates are processed once and edited passages are reprocessed. Each
    narrative gets the `topic_count` topics found in the most passages, all entities, and one
    summary sentence per passage.
    """
    # Split at the last whitespace within the length limit, or at the limit if there is none.
    passage_pattern = (
        rf"(?s).{{1,{passage_length - 1}}}(?:\s|\z)|.{{1,{passage_length}}}"
    )
    chunks = F.regexp_extract_all("text", F.lit(passage_pattern), 0)
    digest = F.sha2(F.concat(F.lit(repr(AGENT_PROMPTS)), "passage"), 256)
    passages = (
        narratives.select(id_column, F.posexplode(chunks).alias("position", "passage"))
        .filter(F.col("passage").rlike(r"\S"))
        .withColumn("digest", digest)
    )
    replies = process_pending(
        passages.select("digest", "passage").dropDuplicates(["digest"]),
        ["digest"],
        lambda pending: generate(pending, model, _with_agent_prompts).drop("passage"),
        replies_path,
        model.requests_per_commit,
    )
    passage_replies = passages.drop("passage").join(replies, "digest")
    annotations = _combine_replies(passage_replies, id_column, topic_count)
    return narratives.join(annotations, id_column, "left").fillna(0, "failed_calls")


def _with_agent_prompts(passages: DataFrame) -> DataFrame:
    prompts = (
        fill_template(template, passage=F.col("passage"))
        for template in AGENT_PROMPTS.values()
    )
    prompts_by_agent = F.map_from_arrays(F.lit(list(AGENT_PROMPTS)), F.array(*prompts))
    return passages.select("*", F.explode(prompts_by_agent).alias("agent", "prompt"))


def _combine_replies(replies: DataFrame, id_column: str, topic_count: int) -> DataFrame:
    """Aggregate passage replies into one row per narrative.

    Each group holds the replies for a single text, so it is no larger than that text's row.
    """
    agent, item = F.col("agent"), F.col("item")
    lines = F.array_distinct(
        F.transform(F.split("response", "\n"), lambda line: F.trim(line))
    )
    items = F.when(agent == "summary", F.array("response")).otherwise(lines)
    mentions = (
        replies.select("*", F.posexplode_outer(items).alias("line", "item"))
        .groupBy(id_column, "agent", "item")
        .agg(
            (-F.count("*")).alias("rarity"),
            F.min(F.struct("position", "line")).alias("first_seen"),
            F.count_if(F.col("status") != GENERATED).alias("failed_calls"),
        )
    )

    def collect_items(agent_name: str, *order_by: str) -> Column:
        is_included = (agent == agent_name) & ~item.isin("", _NO_RESULTS_MARKER)
        return F.sort_array(
            F.collect_list(F.when(is_included, F.struct(*order_by, item)))
        )["item"]

    return mentions.groupBy(id_column).agg(
        F.slice(collect_items("topics", "rarity", "first_seen"), 1, topic_count).alias(
            "topics"
        ),
        collect_items("entities", "first_seen").alias("entities"),
        F.array_join(collect_items("summary", "first_seen"), " ").alias("summary"),
        F.sum("failed_calls").alias("failed_calls"),
    )
