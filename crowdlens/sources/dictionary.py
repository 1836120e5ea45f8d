"""Topic dictionaries: JSON objects that map a signal name to its keywords."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    forall,
    from_json,
    inline,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
)

from crowdlens.files import Location
from crowdlens.functions.columns import with_pushdown_barrier, or_blank
from crowdlens.functions.json_text import deduplicate_keys, parse_object_members
from crowdlens.functions.text import fold_case
from crowdlens.session import materialize_as_table

TopicLists = Mapping[str, Sequence[str]]
# A small in-memory mapping, or a DataFrame of any size with `topic` and `keywords` columns.
Topics = TopicLists | DataFrame

# Built-in topics and keywords, used as a fallback when no valid dictionary is provided.
DEFAULT_TOPICS: TopicLists = {
    "tech_interest": (
        "api backend cloud database docker frontend golang kubernetes python rust".split()
    ),
    "finance_interest": (
        "bitcoin crypto etf fund investment market portfolio stock trading yield".split()
    ),
    "ai_interest": (
        "ai gpt inference learning llm machine model neural training transformer".split()
    ),
    "high_influence": "announce ask build create launch new open release show source".split(),
}

_log = logging.getLogger(__name__)


def _is_keyword_list(member: Column) -> Column:
    return schema_of_variant(member["value"]).isin(
        "VOID", "ARRAY<VOID>", "ARRAY<STRING>"
    )


def resolve_effective_topics(files_df: DataFrame) -> DataFrame:
    """Return one row per dictionary file and topic: file_name, topic, used_defaults, keywords.

    A file overrides the defaults if it is a non-empty JSON object whose values are all string
    arrays or null. Any other content, including null text, falls back to the default topics.
    """
    members = col("members")
    parsed_df = files_df.select(
        "file_name",
        with_pushdown_barrier(parse_object_members("file_text")).alias("members"),
    ).withColumn(
        "used_defaults", (size(members) == 0) | ~forall(members, _is_keyword_list)
    )
    defaults = parse_object_members(lit(json.dumps(DEFAULT_TOPICS)))
    effective_topics = when(col("used_defaults"), defaults).otherwise(
        deduplicate_keys(members)
    )
    keywords = coalesce(col("value").cast("array<string>"), array())
    return parsed_df.select(
        "file_name", "used_defaults", inline(effective_topics)
    ).select(
        "file_name",
        col("key").alias("topic"),
        "used_defaults",
        transform(keywords, or_blank).alias("keywords"),
    )


def load_named_topics(files_df: DataFrame, file_name: str | None) -> Topics:
    """Load the topics of one file in `files_df`, or the defaults if it is missing or invalid."""
    if file_name is None:
        return DEFAULT_TOPICS
    resolved_df = resolve_effective_topics(
        files_df.filter(col("file_name") == file_name)
    )
    topics_df = materialize_as_table(
        resolved_df.filter("NOT used_defaults").select("topic", "keywords")
    )
    if topics_df.isEmpty():
        _log.warning(
            "dictionary %s is missing or unusable; using the default topics", file_name
        )
        return DEFAULT_TOPICS
    return topics_df


def load_topics(spark: SparkSession, path: str | None) -> Topics:
    """Load topics from a dictionary file, or the defaults if it is unset, missing or invalid."""
    if not path:
        return DEFAULT_TOPICS
    if not Location(spark, path).is_file():
        _log.warning("dictionary %s is missing; using the default topics", path)
        return DEFAULT_TOPICS
    text_df = spark.read.text(path, wholetext=True)
    files_df = text_df.select(
        lit(path).alias("file_name"), col("value").alias("file_text")
    )
    return load_named_topics(files_df, path)


def build_topic_table(spark: SparkSession, topics: Topics) -> DataFrame:
    """Convert a topic dictionary to a DataFrame with `topic` and `keywords` columns."""
    if isinstance(topics, DataFrame):
        return topics
    topics_json = json.dumps(
        {topic: list(keywords) for topic, keywords in topics.items()}
    )
    topic_map = from_json(lit(topics_json), "map<string, array<string>>")
    return spark.range(1, numPartitions=1).select(
        explode(topic_map).alias("topic", "keywords")
    )


def build_topic_words(spark: SparkSession, topics: Topics) -> DataFrame:
    """Return one row per topic and distinct lowercase keyword: topic, list_length, word.

    For DataFrame input, the result is materialized so that Spark can choose a join strategy based
    on its actual size.
    """
    words_df = build_topic_table(spark, topics).select(
        "topic",
        size("keywords").alias("list_length"),
        explode(array_distinct(transform("keywords", fold_case))).alias("word"),
    )
    return materialize_as_table(words_df) if isinstance(topics, DataFrame) else words_df
