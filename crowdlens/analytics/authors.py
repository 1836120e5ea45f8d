"""Author reports: rankings, retention, activity and profile changes over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    covar_pop,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from crowdlens.analytics.topics import totals_by_topic
from crowdlens.functions.columns import integer_divide
from crowdlens.functions.json_text import parse_number_map
from crowdlens.functions.scores import engagement, influence
from crowdlens.functions.times import DAY, HOUR, elapsed, utc_date, utc_week
from crowdlens.operators.posts import filter_authored_posts
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.operators.skew import (
    cumulative_histogram,
    join_lookup,
    nearest_rank_percentile,
    top_n_per_group,
    with_running_values,
)
from crowdlens.sources.dictionary import DEFAULT_TOPICS, Topics

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def topic_leaders(
    posts: DataFrame, topics: Topics = DEFAULT_TOPICS, limit: int = 15
) -> DataFrame:
    """Return the top authors per topic and source by engagement on posts tagged with the topic."""
    topic_totals = totals_by_topic(
        filter_authored_posts(posts), AUTHOR_KEY, topics
    ).filter("topic_posts > 0")
    order_by = [desc("topic_engagement"), "username"]
    return top_n_per_group(
        topic_totals, ["topic", "source"], order_by, limit, "leader_rank"
    ).select(
        "topic",
        "source",
        "leader_rank",
        "username",
        "topic_engagement",
        "topic_posts",
        col("posts").alias("all_posts"),
    )


def profile_history(cycle_profiles: DataFrame) -> DataFrame:
    """Return each author's profile versions, with the changes from the previous version.

    Each window partition has one row per cycle, regardless of the author's post count.
    """
    author_window = Window.partitionBy(*AUTHOR_KEY).orderBy("cycle_id")
    prev_keywords = coalesce(lag("top_keywords").over(author_window), array())
    return cycle_profiles.select(
        *AUTHOR_KEY,
        "cycle_id",
        row_number().over(author_window).cast("long").alias("version_no"),
        lead("cycle_id").over(author_window).alias("replaced_in_cycle"),
        "avg_score",
        (col("avg_score") - lag("avg_score").over(author_window)).alias(
            "avg_score_change"
        ),
        size(array_except("top_keywords", prev_keywords))
        .cast("long")
        .alias("new_keywords"),
    )


def signal_distribution(profiles: DataFrame) -> DataFrame:
    """Compute summary statistics per source and signal, including custom signals.

    The median and 90th percentile are exact.
    """
    keys = ["source", "signal_name"]
    scores = profiles.select(
        "source", explode(parse_number_map("signals")).alias(keys[1], "score")
    )
    score = col("score")
    frequency = col("frequency")
    return (
        cumulative_histogram(scores, keys, "score")
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("profiles"),
            F.sum(when(score > 0, frequency).otherwise(0)).alias("positive"),
            (F.sum(score * frequency) / F.sum(frequency)).alias("mean_score"),
            nearest_rank_percentile("score", 50).alias("median_score"),
            nearest_rank_percentile("score", 90).alias("p90_score"),
            F.max(score).alias("max_score"),
        )
    )


def engagement_concentration(posts: DataFrame) -> DataFrame:
    """Compute each author decile's share of engagement per source. Decile 1 is the highest."""
    author_totals = (
        filter_authored_posts(posts)
        .groupBy(*AUTHOR_KEY)
        .agg(count("*").alias("posts"), F.sum(engagement()).alias("engagement"))
    )
    ranked = with_running_values(
        author_totals,
        ["source"],
        [-col("engagement"), "username"],
        sums={"ahead": lit(1)},
    )
    author_counts = ranked.groupBy("source").agg(count("*").alias("population"))
    decile = (integer_divide(10 * col("ahead"), col("population")) + 1).cast("int")
    source_engagement = F.sum("engagement").over(Window.partitionBy("source"))
    return (
        join_lookup(ranked, author_counts, ["source"])
        .groupBy("source", decile.alias("decile"))
        .agg(
            count("*").alias("authors"),
            F.sum("posts").alias("posts"),
            F.sum("engagement").alias("engagement"),
        )
        .withColumn("share", try_divide("engagement", source_engagement))
    )


def author_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly cohort retention per source, with cohorts based on the first post's week."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_window = Window.partitionBy("source", "cohort_week")
    return (
        filter_authored_posts(posts)
        .groupBy(*AUTHOR_KEY)
        # The set size is bounded by the number of weeks, not by the author's post count.
        .agg(collect_set(utc_week("created_at")).alias("weeks"))
        .withColumn("cohort_week", array_min("weeks"))
        .withColumn("week", explode("weeks"))
        .groupBy("source", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_authors"))
        .withColumn("cohort_size", F.max("active_authors").over(cohort_window))
        .withColumn("retention", col("active_authors") / col("cohort_size"))
    )


def author_history_features(posts: DataFrame) -> DataFrame:
    """Compute point-in-time author features for each post, using only strictly earlier posts.

    Besides the event that counts it, each post adds two read events to its author's timeline. They
    sample the running totals one week before the post and immediately before it. The difference is
    the 7-day activity, so no window has to buffer a week of posts for a high-volume author.
    """

    def make_event(timestamp: Column, role: int) -> Column:
        return struct(timestamp.alias("time"), lit(role).alias("role"))

    # Read events sort first on timestamp ties, so simultaneous posts do not count each other.
    read_week_ago, read_current, count_post = range(3)
    created_us = unix_micros("created_at")
    events = array(
        make_event(created_us - 7 * DAY, read_week_ago),
        make_event(created_us, read_current),
        make_event(created_us, count_post),
    )

    def when_role(role: int, value: Column) -> Column:
        return when(col("role") == role, value)

    timeline = with_running_values(
        filter_authored_posts(posts).select(
            *AUTHOR_KEY, "id", engagement().alias("gain"), inline(events)
        ),
        AUTHOR_KEY,
        ["time", "role", "id"],
        sums={
            "posts": when_role(count_post, lit(1)),
            "engagement": when_role(count_post, col("gain")),
        },
        latest={"previous": when_role(count_post, col("time"))},
    )
    prior_posts = F.max(when_role(read_current, col("posts")))
    prior_engagement = F.max(when_role(read_current, col("engagement")))
    gap_us = F.max(when_role(read_current, col("time") - col("previous")))
    return (
        timeline.filter(col("role") != count_post)
        .groupBy("id")
        .agg(
            prior_posts.alias("prior_posts"),
            (prior_posts - F.max(when_role(read_week_ago, col("posts")))).alias(
                "posts_last_7d"
            ),
            when(
                prior_posts > 0, influence(try_divide(prior_engagement, prior_posts))
            ).alias("prior_influence"),
            (gap_us / HOUR).alias("hours_since_previous"),
        )
    )


def rolling_active_authors(
    fetches: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct authors fetched over trailing windows by merging daily HLL sketches."""
    daily_sketches = (
        filter_authored_posts(fetches)
        .groupBy("source", utc_date("fetched_at").alias("crawl_day"))
        .agg(hll_sketch_agg("username", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    day_window = Window.partitionBy("source").orderBy(unix_date("crawl_day"))

    def estimate_authors(days: int) -> Column:
        merged_sketch = hll_union_agg("sketch").over(
            day_window.rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"authors_{days}d")

    return daily_sketches.select(
        "source", "crawl_day", *map(estimate_authors, window_days)
    )


def signal_stability(scored_profiles: DataFrame) -> DataFrame:
    """Measure score changes between an author's consecutive profiles, per source and signal.

    The profile table stores only each author's latest cycle. A signal with low autocorrelation
    therefore says little about the author and is a poor basis for segmentation.
    """
    author_window = Window.partitionBy(*AUTHOR_KEY).orderBy("cycle_id")
    score = col("score")
    prev_score = col("earlier_signals")[col("signal_name")]
    has_variance = (F.min(score) < F.max(score)) & (
        F.min(prev_score) < F.max(prev_score)
    )
    correlation = (
        covar_pop(score, prev_score) / stddev_pop(score) / stddev_pop(prev_score)
    )
    return (
        scored_profiles.withColumn(
            "earlier_signals", lag("signals").over(author_window)
        )
        .filter(col("earlier_signals").isNotNull())
        .select(
            "source",
            "earlier_signals",
            explode("signals").alias("signal_name", "score"),
        )
        .groupBy("source", "signal_name")
        .agg(
            count("*").alias("successions"),
            avg(F.abs(score - prev_score)).alias("mean_change"),
            when(has_variance, correlation).alias("correlation"),
        )
    )


def posting_rhythm(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Summarize the time between posts for authors with at least `min_posts`, for bot detection.

    `burstiness` is -1 for periodic posting, near 0 for random posting and near 1 for sparse bursts
    (Goh and Barabási, 2008). It is null if all of an author's posts have the same timestamp.
    """
    timeline = with_running_values(
        filter_authored_posts(posts).select(*AUTHOR_KEY, "created_at", "id"),
        AUTHOR_KEY,
        ["created_at", "id"],
        latest={"previous": col("created_at")},
    )
    gap_hours = elapsed("previous", "created_at", HOUR)
    mean = avg(gap_hours)
    stddev = stddev_pop(gap_hours)
    return (
        timeline.groupBy(*AUTHOR_KEY)
        .agg(
            count("*").alias("posts"),
            mean.alias("mean_pause_hours"),
            F.max(gap_hours).alias("longest_pause_hours"),
            try_divide(stddev - mean, stddev + mean).alias("burstiness"),
        )
        .filter(col("posts") >= min_posts)
    )
