"""Reports on each post's fetch history, which the posts table does not retain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)

from crowdlens.functions.columns import null_to_zero
from crowdlens.functions.scores import engagement, freshness, virality
from crowdlens.functions.times import HOUR, elapsed
from crowdlens.operators.posts import DELETED_AUTHOR, with_defaults
from crowdlens.operators.profiles import get_cycle_clocks
from crowdlens.operators.skew import join_lookup, top_n_per_group, with_running_values


def engagement_growth(fetches: DataFrame) -> DataFrame:
    """Summarize how each post's engagement changed across fetches, ordered by fetch time."""
    order_by = ["fetched_at", "cycle_id", "seq"]
    value = col("engagement")
    snapshots = with_running_values(
        fetches.select("id", *order_by, engagement().alias("engagement")).distinct(),
        ["id"],
        order_by,
        sums={"earlier": lit(1)},
        latest={"previous": value},
    )
    gain = col("last_engagement") - col("first_engagement")
    return (
        snapshots.groupBy("id")
        .agg(
            count("*").alias("fetches"),
            min_by(value, "earlier").alias("first_engagement"),
            max_by(value, "earlier").alias("last_engagement"),
            F.max(value).alias("peak_engagement"),
            count_if(value < col("previous")).alias("drops"),
            elapsed(F.min("fetched_at"), F.max("fetched_at"), HOUR).alias(
                "hours_tracked"
            ),
        )
        .withColumn("gain_per_hour", try_divide(gain, "hours_tracked"))
    )


def rising_posts(fetches: DataFrame, limit: int = 10) -> DataFrame:
    """Return each cycle's top posts by virality times freshness at the cycle's reference time."""
    latest_fetches = fetches.groupBy("cycle_id", "id").agg(
        virality(max_by(engagement(), "seq")).alias("virality"),
        max_by("created_at", "seq").alias("created_at"),
    )
    scored = (
        join_lookup(latest_fetches, get_cycle_clocks(fetches), ["cycle_id"])
        .withColumn("freshness", freshness("created_at", "clock"))
        .withColumn("heat", col("virality") * col("freshness"))
    )
    return top_n_per_group(
        scored, ["cycle_id"], [desc("heat"), "id"], limit, "heat_rank"
    ).select("cycle_id", "heat_rank", "id", "virality", "freshness", "heat")


def post_edits(fetches: DataFrame) -> DataFrame:
    """Return fetches whose author, title or body changed since the post's previous fetch.

    Bodies are compared by SHA-256 digest to avoid shuffling the full text.
    """
    order_by = ["cycle_id", "seq"]
    content = struct("author", "title", unhex(sha2("body", 256)).alias("body"))
    versions = (
        with_defaults(fetches).select("id", *order_by, content.alias("new")).distinct()
    )
    old, new = col("old"), col("new")
    change_flags = {
        name: old[name] != new[name] for name in ("author", "title", "body")
    }
    return (
        with_running_values(versions, ["id"], order_by, latest={"old": new})
        .filter(old != new)
        .select(
            "id",
            *order_by,
            *(flag.alias(f"{name}_changed") for name, flag in change_flags.items()),
            (change_flags["author"] & (new["author"] == DELETED_AUTHOR)).alias(
                "deleted"
            ),
            old["title"].alias("old_title"),
            new["title"].alias("new_title"),
        )
    )


def refetch_yield(
    fetches: DataFrame, age_buckets: Sequence[int] = (6, 24, 72, 168)
) -> DataFrame:
    """Compute how often a refetch changes a post's metrics, by source and post age in hours.

    Shows the age beyond which refetching is no longer useful. Each age bucket is identified by its
    lower bound, `min_age_hours`.
    """
    order_by = ["fetched_at", "cycle_id", "seq"]
    age_hours = elapsed("created_at", "fetched_at", HOUR)
    age_bucket = greatest(
        lit(0), *(when(age_hours >= hours, hours) for hours in age_buckets)
    )
    metrics = struct(
        engagement().alias("engagement"), null_to_zero("score").alias("score")
    )
    snapshots = fetches.select(
        "id",
        *order_by,
        "source",
        age_bucket.alias("min_age_hours"),
        metrics.alias("new"),
    ).distinct()
    old, new = col("old"), col("new")
    return (
        with_running_values(snapshots, ["id"], order_by, latest={"old": new})
        .filter(old.isNotNull())
        .groupBy("source", "min_age_hours")
        .agg(
            count("*").alias("refetches"),
            count_if(old != new).alias("changed"),
            avg(new["engagement"] - old["engagement"]).alias("mean_gain"),
        )
        .withColumn("change_rate", col("changed") / col("refetches"))
    )
