"""Topic reports and keyword suggestions for extending a topic dictionary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from crowdlens.functions.arrays import distinct_elements
from crowdlens.functions.columns import with_pushdown_barrier, null_to_zero
from crowdlens.functions.scores import engagement, topic_matches
from crowdlens.functions.text import STOP_WORDS, fold_case, is_keyword, tokens
from crowdlens.functions.times import utc_date
from crowdlens.operators.graph import personalised_page_rank
from crowdlens.operators.pairs import to_directed_edges, count_co_occurrences
from crowdlens.operators.signals import BEHAVIOUR_SIGNALS
from crowdlens.session import materialize
from crowdlens.sources.dictionary import (
    DEFAULT_TOPICS,
    TopicLists,
    build_topic_words,
    resolve_effective_topics,
)


def totals_by_topic(
    posts: DataFrame, group_cols: Sequence[str], topics: TopicLists
) -> DataFrame:
    """Aggregate post counts and engagement by group and topic.

    `posts` counts all posts in the group. `topic_posts` and `topic_engagement` cover only those
    with a tag that matches the topic.
    """
    topic_flags = array(
        *(topic_matches("folded", keywords) > 0 for keywords in topics.values())
    )

    def aggregate_topic(index: int, topic: str) -> Column:
        is_match = col("on_topic")[index]
        return struct(
            lit(topic).alias("topic"),
            count_if(is_match).alias("topic_posts"),
            null_to_zero(F.sum(when(is_match, engagement()))).alias("topic_engagement"),
        )

    topic_totals = array(
        *(aggregate_topic(index, topic) for index, topic in enumerate(topics))
    )
    return (
        posts.withColumn("folded", transform("tags", fold_case))
        .withColumn("on_topic", with_pushdown_barrier(topic_flags))
        .groupBy(*group_cols)
        .agg(count("*").alias("posts"), topic_totals.alias("by_topic"))
        .select(*group_cols, "posts", inline_outer("by_topic"))
    )


def topic_share_daily(
    posts: DataFrame, topics: TopicLists = DEFAULT_TOPICS
) -> DataFrame:
    """Compute each topic's share of posts and its engagement, by creation date and source."""
    dated_posts = posts.withColumn("post_day", utc_date("created_at"))
    return totals_by_topic(dated_posts, ["post_day", "source"], topics).select(
        "post_day",
        "source",
        "topic",
        "posts",
        "topic_posts",
        (col("topic_posts") / col("posts")).alias("share"),
        "topic_engagement",
    )


def expand_topic_keywords(
    posts: DataFrame, topics: TopicLists = DEFAULT_TOPICS, steps: int = 10
) -> DataFrame:
    """Score candidate tags for each topic using personalised PageRank seeded with its keywords.

    Edges are weighted by the number of posts in which both tags occur. Each topic has its own
    score column, so one pass over the graph per iteration updates all topics. Each topic's scores
    sum to 1.
    """
    tag_pairs = materialize(count_co_occurrences(posts, "tags"))
    edges = to_directed_edges(tag_pairs.withColumnRenamed("together", "weight"))
    topic_words = build_topic_words(posts.sparkSession, topics).withColumnRenamed(
        "word", "src"
    )
    seeds = materialize(
        edges.join(topic_words, "src")
        .select("topic", col("src").alias("node"))
        .distinct()
    )
    score_cols = {topic: f"score_{index}" for index, topic in enumerate(topics)}
    initial_scores = (
        null_to_zero(F.max(when(col("topic") == topic, 1 / col("count")))).alias(name)
        for topic, name in score_cols.items()
    )
    seeds_by_node = seeds.join(seeds.groupBy("topic").count(), "topic").groupBy("node")
    ranks = personalised_page_rank(
        materialize(seeds_by_node.agg(*initial_scores)),
        edges,
        list(score_cols.values()),
        steps,
    )
    scores_by_topic = map_from_arrays(
        lit(list(score_cols)), array(*score_cols.values())
    )
    return (
        ranks.select("node", explode(scores_by_topic).alias("topic", "score"))
        .filter(col("score") > 0)
        .join(seeds.withColumn("seed", lit(True)), ["topic", "node"], "left")
        .select(
            "topic",
            col("node").alias("tag"),
            isnotnull("seed").alias("is_seed"),
            "score",
        )
    )


def dictionary_coverage(dictionary_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the profiles that match each word of each dictionary file, and flag invalid entries.

    Duplicates and words that can never be keywords still count toward the length of a topic's
    list, so they lower every score for that topic.
    """
    word = col("word")
    entries = (
        resolve_effective_topics(dictionary_files)
        .select(
            "file_name",
            "topic",
            explode(transform("keywords", fold_case)).alias("word"),
        )
        .groupBy("file_name", "topic", "word")
        .agg(count("*").alias("entries"))
    )
    keywords = distinct_elements(transform("top_keywords", fold_case))
    profile_counts = (
        profiles.select(explode(keywords).alias("word")).groupBy("word").count()
    )
    flaw = (
        when(col("topic").isin(*BEHAVIOUR_SIGNALS), "topic_overridden")
        .when(tokens(word) != array(word), "not_one_token")
        .when(word.isin(STOP_WORDS), "stop_word")
        .when(~is_keyword(word), "too_short")
        .when(col("entries") > 1, "repeated")
    )
    return entries.join(profile_counts, "word", "left").select(
        *entries.columns, null_to_zero("count").alias("profiles"), flaw.alias("flaw")
    )
