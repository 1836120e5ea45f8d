"""Reports that compare subreddits and sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    weekday,
    when,
)

from crowdlens.analytics.tags import explode_tags
from crowdlens.functions.columns import fraction_sort_keys_desc, or_blank, null_to_zero
from crowdlens.functions.scores import VIRALITY_CEILING, engagement
from crowdlens.functions.times import utc_date, utc_hour
from crowdlens.operators.ingest import REDDIT
from crowdlens.operators.pairs import count_co_occurrences
from crowdlens.operators.posts import filter_authored_posts, has_author
from crowdlens.operators.skew import (
    cumulative_histogram,
    join_lookup,
    nearest_rank_percentile,
    top_n_per_group,
)

_HOURS_PER_WEEK = 7 * 24
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def has_subreddit() -> Column:
    """Return a predicate that matches posts with a non-empty subreddit."""
    return col("subreddit") != ""


def subreddit_memberships(posts: DataFrame) -> DataFrame:
    """Count `posts` per author and subreddit."""
    reddit_posts = filter_authored_posts(
        posts.filter((col("source") == REDDIT) & has_subreddit())
    )
    return reddit_posts.groupBy("username", "subreddit").agg(
        F.count("*").alias("posts")
    )


def audience_overlap(memberships: DataFrame) -> DataFrame:
    """Compute audience sizes and Jaccard similarity for each pair of subreddits sharing an author.

    Takes the output of `subreddit_memberships`. Author pairs are never generated. Each author's
    array has one entry per subreddit, regardless of post count, and every pair generated from it
    corresponds to an output row.
    """
    author_subreddits = memberships.groupBy("username").agg(
        collect_list("subreddit").alias("homes")
    )
    pairs = count_co_occurrences(author_subreddits, "homes").toDF(
        "subreddit_a", "subreddit_b", "shared_authors"
    )
    audience_sizes = memberships.groupBy("subreddit").count()
    for subreddit_col, size_col in (
        ("subreddit_a", "authors_a"),
        ("subreddit_b", "authors_b"),
    ):
        pairs = join_lookup(
            pairs, audience_sizes.toDF(subreddit_col, size_col), [subreddit_col]
        )
    intersection_size = col("shared_authors")
    union_size = col("authors_a") + col("authors_b") - intersection_size
    return pairs.select(
        "subreddit_a",
        "subreddit_b",
        "authors_a",
        "authors_b",
        intersection_size,
        (intersection_size / union_size).alias("overlap"),
    )


def subreddit_scorecard(posts: DataFrame) -> DataFrame:
    """Report volume, authors, exact median engagement and the top post per source and subreddit."""
    keys = ["source", "subreddit"]
    scored = posts.withColumns(
        {"subreddit": or_blank("subreddit"), "engagement": engagement()}
    )
    top_post = F.min(struct((-col("engagement")).alias("behind"), "id"))
    author_stats = (
        scored.groupBy(*keys, "author")
        .agg(top_post.alias("best"))
        .groupBy(*keys)
        .agg(
            count_if(has_author()).alias("authors"),
            F.min("best")["id"].alias("top_post_id"),
        )
    )
    value = col("engagement")
    frequency = col("frequency")
    engagement_stats = (
        cumulative_histogram(scored, keys, "engagement")
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("posts"),
            F.sum(value * frequency).alias("total_engagement"),
            nearest_rank_percentile("engagement", 50).alias("median_engagement"),
            F.sum(when(value >= VIRALITY_CEILING, frequency).otherwise(0)).alias(
                "viral_posts"
            ),
        )
    )
    return engagement_stats.join(author_stats, keys).select(
        *keys,
        "posts",
        "authors",
        "total_engagement",
        "median_engagement",
        "viral_posts",
        "top_post_id",
    )


def subreddit_keywords(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each subreddit's tags by post count, weighted by its share of the tag's total usage."""
    subreddit_counts = (
        explode_tags(posts.filter(has_subreddit()), "subreddit")
        .groupBy("subreddit", "tag")
        .agg(F.count("*").alias("posts"))
    )
    tag_totals = subreddit_counts.groupBy("tag").agg(F.sum("posts").alias("all_posts"))
    count = col("posts").cast("decimal(18,0)")
    order_by = [*fraction_sort_keys_desc(count * count, col("all_posts")), "tag"]
    counts_with_totals = join_lookup(subreddit_counts, tag_totals, ["tag"])
    return top_n_per_group(
        counts_with_totals, ["subreddit"], order_by, limit, "keyword_rank"
    ).select(
        "subreddit",
        "keyword_rank",
        "tag",
        "posts",
        "all_posts",
        ((count * count).cast("double") / col("all_posts")).alias("weight"),
    )


def posting_hours(posts: DataFrame) -> DataFrame:
    """Compute post count and mean engagement per source for all 168 hours of the week."""
    hour_of_week = weekday(utc_date("created_at")) * 24 + utc_hour("created_at")
    stats_by_source = (
        posts.groupBy("source", hour_of_week.alias("hour"))
        .agg(
            struct(F.count("*").alias("posts"), avg(engagement()).alias("mean")).alias(
                "cell"
            )
        )
        .groupBy("source")
        .agg(
            map_from_entries(collect_list(struct("hour", "cell"))).alias("cells"),
            F.sum("cell.posts").alias("all_posts"),
        )
    )
    hour = col("hour")
    hour_stats = col("cells")[hour]
    all_hours = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    return stats_by_source.withColumn("hour", all_hours).select(
        "source",
        (floor(hour / 24) + 1).cast("int").alias("day_of_week"),
        (hour % 24).alias("hour_of_day"),
        null_to_zero(hour_stats["posts"]).alias("posts"),
        (null_to_zero(hour_stats["posts"]) / col("all_posts")).alias("share"),
        hour_stats["mean"].alias("mean_engagement"),
    )


def engagement_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate engagement percentiles using one mergeable quantile sketch per source."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(engagement(), probabilities, _QUANTILE_ACCURACY)
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        posts.groupBy("source")
        .agg(F.count("*").alias("posts"), estimates.alias("estimates"))
        .select("source", "posts", explode(by_percentile).alias("level", "engagement"))
        .select("source", "level", "posts", "engagement")
    )
