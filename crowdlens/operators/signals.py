"""Signal scoring for profiles and posts, and parsing of stored profile signals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from crowdlens.functions import scores
from crowdlens.functions.columns import with_pushdown_barrier, null_to_zero
from crowdlens.functions.json_text import parse_number_map, set_json_number
from crowdlens.functions.text import fold_case
from crowdlens.functions.times import DAY, elapsed
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.operators.skew import join_lookup
from crowdlens.session import materialize_as_table
from crowdlens.sources.dictionary import (
    DEFAULT_TOPICS,
    TopicLists,
    Topics,
    build_topic_words,
)

BEHAVIOUR_SIGNALS = ("influence_score", "activity_consistency", "recency")
STANDARD_SIGNALS = (*DEFAULT_TOPICS, *BEHAVIOUR_SIGNALS)


def _is_unreserved_topic() -> Column:
    """Return true for topics whose name does not collide with a behaviour signal."""
    return ~col("topic").isin(*BEHAVIOUR_SIGNALS)


def _topic_matches(
    profiles: DataFrame, keys: Sequence[str], topics: Topics
) -> DataFrame:
    """Return `matches` and `score` for each (profile, topic) pair that shares a word."""
    keywords = profiles.select(*keys, explode("top_keywords").alias("keyword"))
    words = build_topic_words(profiles.sparkSession, topics).filter(
        _is_unreserved_topic()
    )
    score = scores.topic_affinity(col("matches"), col("list_length"))
    return (
        join_lookup(
            keywords.withColumn("word", fold_case("keyword")), words, ["word"], "inner"
        )
        .groupBy(*keys, "topic", "list_length")
        .agg(count("*").alias("matches"))
        .select(*keys, "topic", "matches", score.alias("score"))
    )


def _score_topics_inline(profiles: DataFrame, topics: TopicLists) -> DataFrame:
    """Set `signals` to the topic scores using one expression per topic, without a shuffle."""
    affinities = {
        name: scores.topic_affinity(
            scores.topic_matches("folded", words), lit(len(words))
        )
        for name, words in topics.items()
        if name not in BEHAVIOUR_SIGNALS
    }
    score_map = map_from_arrays(lit(list(affinities)), array(*affinities.values()))
    case_folded = profiles.withColumn("folded", transform("top_keywords", fold_case))
    return case_folded.withColumn("signals", score_map).drop("folded")


def _score_topics_by_join(profiles: DataFrame, topics: DataFrame) -> DataFrame:
    """Set `signals` to the topic scores by joining on words, with one plan for any dictionary."""
    indexed = materialize_as_table(
        profiles.withColumn("row", monotonically_increasing_id())
    )
    matched = (
        _topic_matches(indexed, ["row"], topics)
        .groupBy("row")
        .agg(map_from_entries(collect_list(struct("topic", "score"))).alias("matched"))
    )
    # Every profile lists all topics, so the collected names are no larger than one output row.
    names = (
        topics.filter(_is_unreserved_topic())
        .agg(sort_array(collect_list("topic")))
        .scalar()
    )
    topic_scores = transform("names", lambda name: null_to_zero(col("matched")[name]))
    return (
        indexed.join(matched, "row", "left")
        .withColumn("names", names)
        .withColumn("signals", map_from_arrays("names", topic_scores))
        .drop("row", "matched", "names")
    )


def with_signals(profiles: DataFrame, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    """Add the `signals` map to profiles: all topic scores, then the non-null behaviour signals."""
    values = array(
        when(col("post_count") > 0, scores.influence(col("avg_score"))),
        scores.activity_consistency(map_values("active_hours")),
        scores.recency("last_seen", "updated_at"),
    )
    behaviour = map_from_arrays(lit(list(BEHAVIOUR_SIGNALS)), values)
    non_null = map_filter(behaviour, lambda _, score: score.isNotNull())
    score_topics = (
        _score_topics_by_join if isinstance(topics, DataFrame) else _score_topics_inline
    )
    return score_topics(profiles, topics).withColumn(
        "signals", map_concat("signals", non_null)
    )


def with_parsed_signals(stored_profiles: DataFrame) -> DataFrame:
    """Parse the stored `signals` JSON into a map. Malformed JSON yields an empty map."""
    return stored_profiles.withColumn(
        "signals", with_pushdown_barrier(parse_number_map("signals"))
    )


def signal_columns(names: Sequence[str] = STANDARD_SIGNALS) -> list[Column]:
    """Extract one column per name from the `signals` map. Missing signals are null."""
    return [col("signals")[name].alias(name) for name in names]


def rescore_profiles(stored_profiles: DataFrame, topics: Topics) -> DataFrame:
    """Score stored keywords against a dictionary, with one row per matching profile and topic.

    Cost scales with the number of matches, not the number of topics.
    """
    return _topic_matches(stored_profiles, AUTHOR_KEY, topics)


def refresh_recency(stored_profiles: DataFrame, as_of: datetime) -> DataFrame:
    """Recompute the recency in `signals` at `as_of` for profiles with a non-null `last_seen`.

    Also adds idle_days, recency, old_recency and went_stale, which describe the change.
    """
    now = lit(as_of)
    new_recency = col("recency")
    old_recency = col("old_recency")
    with_recency = stored_profiles.withColumns(
        {
            "idle_days": elapsed("last_seen", now, DAY),
            "recency": when(
                col("last_seen").isNotNull(), scores.recency("last_seen", now)
            ),
            "old_recency": parse_number_map("signals")["recency"],
        }
    )
    updated_json = set_json_number("signals", "recency", new_recency)
    return with_recency.withColumns(
        {
            "went_stale": coalesce((old_recency > 0) & (new_recency == 0), lit(False)),
            "signals": when(new_recency.isNotNull(), updated_json).otherwise(
                col("signals")
            ),
        }
    )


def post_signals(posts: DataFrame, as_of: datetime) -> DataFrame:
    """Return a virality row and a freshness row per post, each with confidence and description."""
    now = lit(as_of)

    def make_signal(
        name: str, score: Column, confidence: float, description: str
    ) -> Column:
        return struct(
            lit(name).alias("name"),
            score.alias("score"),
            lit(confidence).alias("confidence"),
            lit(description).alias("description"),
        )

    signals = array(
        make_signal(
            "virality",
            scores.virality(scores.engagement()),
            scores.VIRALITY_CONFIDENCE,
            f"Engagement as a share of {scores.VIRALITY_CEILING}",
        ),
        make_signal(
            "freshness",
            scores.freshness("created_at", now),
            scores.FRESHNESS_CONFIDENCE,
            f"Shrinks by a factor of e for every {scores.FRESHNESS_DECAY_HOURS} hours of age",
        ),
    )
    return posts.select("id", inline(signals), now.alias("computed_at"))
