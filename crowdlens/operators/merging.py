"""Upsert rules for the post and profile tables.

Every row stores the sort keys of its first and last arrival. This turns an upsert into a plain
aggregation that is idempotent under replay and independent of batch boundaries and order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    current_timestamp,
    max_by,
    min_by,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from crowdlens.functions.columns import ColumnOrName
from crowdlens.operators.posts import (
    filter_authored_posts,
    position_in_cycle,
    with_defaults,
    with_tags,
)
from crowdlens.operators.profiles import AUTHOR_KEY, latest_profiles
from crowdlens.operators.signals import with_signals
from crowdlens.schemas import LONG, POST, PROFILE, UNTAGGED_POST, schema
from crowdlens.sources.dictionary import DEFAULT_TOPICS, Topics

ARRIVAL_TYPE = ArrayType(LONG)
# Updated by later arrivals: a post's counts and fetch time, and profile values except `first_seen`.
REFRESHED_POST_COLUMNS = ("score", "num_comments", "fetched_at")
REFRESHED_PROFILE_COLUMNS = tuple(
    name for name in PROFILE.names if name not in (*AUTHOR_KEY, "first_seen")
)


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with equal `keys` are merged. `fold` must be associative and commutative.

    The optional `patch` computes the same columns from exactly two rows, either of which may be
    missing and therefore all null.
    """

    schema: StructType
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]
    patch: (
        Callable[[Mapping[str, Column], Mapping[str, Column]], list[Column]] | None
    ) = None


def arrival_key(*parts: ColumnOrName) -> Column:
    """Build an arrival-order sort key. The empty key, used for inherited rows, sorts first."""
    return array(*parts).cast(ARRIVAL_TYPE)


def with_arrival(df: DataFrame, arrival: Column) -> DataFrame:
    """Set both `first_arrival` and `last_arrival` to `arrival`."""
    return df.withColumns({"first_arrival": arrival, "last_arrival": arrival})


def upsert_rule(
    row_schema: StructType, keys: Sequence[str], refreshed: Sequence[str]
) -> MergeRule:
    """Build a rule: last write wins for `refreshed` columns, first for the rest, nulls included."""

    def aggregate_column(name: str) -> Column:
        if name in refreshed:
            return max_by(name, "last_arrival").alias(name)
        return min_by(name, "first_arrival").alias(name)

    def fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(aggregate_column(name) for name in row_schema.names if name not in keys),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )

    def patch(
        existing: Mapping[str, Column], incoming: Mapping[str, Column]
    ) -> list[Column]:
        is_new = existing["first_arrival"].isNull()
        is_later = is_new | (incoming["last_arrival"] > existing["last_arrival"])
        is_earlier = is_new | (incoming["first_arrival"] < existing["first_arrival"])

        def patch_column(name: str) -> Column:
            should_update = (
                is_later if name in (*refreshed, "last_arrival") else is_earlier
            )
            return (
                existing[name]
                if name in keys
                else when(should_update, incoming[name]).otherwise(existing[name])
            )

        return [patch_column(name).alias(name) for name in stored_schema.names]

    stored_schema = schema(
        *row_schema, first_arrival=ARRIVAL_TYPE, last_arrival=ARRIVAL_TYPE
    )
    return MergeRule(stored_schema, keys, fold, patch)


def sum_rule(row_schema: StructType, keys: Sequence[str]) -> MergeRule:
    """Build a rule that sums non-key columns. Not idempotent: apply each batch exactly once."""

    def fold(df: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in row_schema.names if name not in keys
        )
        return df.groupBy(*keys).agg(*totals)

    return MergeRule(row_schema, keys, fold)


def distinct_rule(row_schema: StructType, keys: Sequence[str]) -> MergeRule:
    """Build a rule that deduplicates by `keys`, assuming rows with equal keys are identical."""
    return MergeRule(row_schema, keys, lambda df: df.dropDuplicates(list(keys)))


POST_RULE = upsert_rule(POST, ["id"], REFRESHED_POST_COLUMNS)
PROFILE_RULE = upsert_rule(PROFILE, AUTHOR_KEY, REFRESHED_PROFILE_COLUMNS)


def crawl_order(fetched: DataFrame) -> Column:
    """Return the arrival key of fetched posts: cycle, then position in the batch, never time."""
    return concat(arrival_key("cycle_id"), position_in_cycle(fetched))


def with_crawl_order(fetched: DataFrame) -> DataFrame:
    """Set both arrival columns of fetched posts to their `crawl_order`."""
    return with_arrival(fetched, crawl_order(fetched))


def deduplicate_posts(fetched: DataFrame) -> DataFrame:
    """Deduplicate untagged fetches by id, keeping the first text and the latest counts."""
    rule = upsert_rule(UNTAGGED_POST, ["id"], REFRESHED_POST_COLUMNS)
    return rule.fold(with_crawl_order(with_defaults(fetched)))


def post_changes(fetched: DataFrame) -> DataFrame:
    """Build post table upserts from untagged fetches. Only each id's first text is tokenised."""
    return with_tags(deduplicate_posts(fetched))


def profile_arrivals(posts: DataFrame) -> DataFrame:
    """Return the keys and `first_arrival` cycles of `profile_changes` without building profiles."""
    first_cycle = arrival_key(F.min("cycle_id")).alias("first_arrival")
    return filter_authored_posts(posts).groupBy(*AUTHOR_KEY).agg(first_cycle)


def profile_changes(posts: DataFrame, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    """Build profile table upserts, in the stored schema, from complete cycles of posts.

    If a cycle is rescored, for example with a new dictionary or late-arriving posts, the latest
    result wins. Late-arriving posts can only move the first cycle's `first_seen` earlier.
    """
    json_cols = {
        name: to_json(name) for name in ("active_hours", "top_subreddits", "signals")
    }
    arrival_cols = {
        "first_arrival": arrival_key("first_cycle_id", unix_micros("first_seen")),
        "last_arrival": arrival_key("cycle_id", unix_micros(current_timestamp())),
    }
    scored = with_signals(latest_profiles(posts), topics)
    return scored.withColumns(json_cols | arrival_cols).select(
        *PROFILE_RULE.schema.names
    )
