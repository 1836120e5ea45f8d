"""Common queries on the stored tables: counts, top-N lists, searches and audience segments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    desc,
    explode,
    lit,
    substring,
    when,
)

from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.operators.signals import signal_columns, with_parsed_signals
from crowdlens.operators.skew import top_n

TITLE_PREVIEW_LENGTH = 60


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def posts_by_source(posts: DataFrame) -> DataFrame:
    """Count posts per source."""
    return posts.groupBy("source").agg(count("*").alias("posts"))


def recent_posts(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently fetched posts, with truncated titles."""
    return top_n(posts, [desc("fetched_at"), "id"], limit, "list_rank").select(
        "list_rank",
        "id",
        "source",
        "author",
        substring("title", 1, TITLE_PREVIEW_LENGTH).alias("title"),
        "score",
    )


def top_by_signal(
    profiles: DataFrame, signal: str, threshold: float, limit: int
) -> DataFrame:
    """Return the top profiles whose `signal` exceeds `threshold`, with `signals` as a map."""
    score = col("signals")[signal]
    candidates = with_parsed_signals(profiles).filter(score > threshold)
    return top_n(candidates, [score.desc(), *AUTHOR_KEY], limit, "list_rank")


def top_ai_users(
    profiles: DataFrame, threshold: float = 0.2, limit: int = 15
) -> DataFrame:
    """Return the top authors by AI interest, with their tech interest and post count."""
    return top_by_signal(profiles, "ai_interest", threshold, limit).select(
        "list_rank",
        *AUTHOR_KEY,
        col("signals")["ai_interest"].alias("ai_score"),
        col("signals")["tech_interest"].alias("tech_score"),
        "post_count",
    )


def high_ai_users(
    profiles: DataFrame, threshold: float = 0.5, limit: int = 20
) -> DataFrame:
    """Return the top authors with high AI interest, with their influence score."""
    return top_by_signal(profiles, "ai_interest", threshold, limit).select(
        "list_rank",
        *AUTHOR_KEY,
        col("signals")["ai_interest"].alias("ai_score"),
        col("signals")["influence_score"].alias("influence"),
    )


def find_posts(
    posts: DataFrame,
    source: str | None = None,
    author: str | None = None,
    tag: str | None = None,
    created_from: datetime | None = None,
    created_before: datetime | None = None,
) -> DataFrame:
    """Return posts matching all given filters. All except `tag` are pushed down to the scan."""
    if source is not None:
        posts = posts.filter(col("source") == source)
    if author is not None:
        posts = posts.filter(col("author") == author)
    if tag is not None:
        posts = posts.filter(array_contains("tags", tag))
    if created_from is not None:
        posts = posts.filter(col("created_at") >= created_from)
    if created_before is not None:
        posts = posts.filter(col("created_at") < created_before)
    return posts


def find_profiles(
    profiles: DataFrame, source: str | None = None, seen_since: datetime | None = None
) -> DataFrame:
    """Return profiles matching all given filters."""
    if source is not None:
        profiles = profiles.filter(col("source") == source)
    if seen_since is not None:
        profiles = profiles.filter(col("last_seen") >= seen_since)
    return profiles


@dataclass(frozen=True)
class Segment:
    """An audience segment defined by exclusive lower and upper bounds on profile signals."""

    name: str
    above: Mapping[str, float] = field(default_factory=dict)
    below: Mapping[str, float] = field(default_factory=dict)

    def holds(self, signals: Column) -> Column:
        conditions = [
            signals[name] > lower_bound for name, lower_bound in self.above.items()
        ]
        conditions += [
            signals[name] < upper_bound for name, upper_bound in self.below.items()
        ]
        return reduce(and_, conditions, lit(True))


DEFAULT_SEGMENTS = (
    Segment("influential_ai", above={"ai_interest": 0.2, "influence_score": 0.2}),
    Segment("active_tech", above={"tech_interest": 0.3, "recency": 0.5}),
    Segment("stale", below={"recency": 0.2}),
)


def segment_profiles(
    profiles: DataFrame,
    segments: Sequence[Segment] = DEFAULT_SEGMENTS,
    output_signals: Sequence[str] = (
        "ai_interest",
        "tech_interest",
        "influence_score",
        "recency",
    ),
) -> DataFrame:
    """Return one row per profile and matching segment, with `output_signals`, in a single scan."""
    signals = col("signals")
    segment_names = array(
        *(when(segment.holds(signals), segment.name) for segment in segments)
    )
    return with_parsed_signals(profiles).select(
        explode(array_compact(segment_names)).alias("segment"),
        *AUTHOR_KEY,
        *signal_columns(output_signals),
    )
