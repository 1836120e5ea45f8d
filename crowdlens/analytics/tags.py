"""Reports on tags and keywords. Each post is counted once per distinct tag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    log,
    min_by,
    struct,
    unix_date,
    xxhash64,
)

from crowdlens.functions.arrays import distinct_elements
from crowdlens.functions.columns import (
    ColumnOrName,
    fraction_sort_keys_desc,
    null_to_zero,
)
from crowdlens.functions.text import is_keyword, post_text, tokens
from crowdlens.functions.times import utc_date
from crowdlens.operators.graph import propagate_labels
from crowdlens.operators.pairs import to_directed_edges, count_co_occurrences
from crowdlens.operators.posts import filter_authored_posts
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.operators.skew import join_lookup, top_n_per_group
from crowdlens.session import materialize

# 2^13 registers give a standard error of 1.1%. Sketches for rare tags use only a few bytes.
_HLL_LG_CONFIG_K = 13


def explode_tags(posts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per post and distinct `tag`, with the given columns."""
    return posts.select(*columns, explode(distinct_elements("tags")).alias("tag"))


def tag_counts(posts: DataFrame) -> DataFrame:
    """Count `posts` per `tag`."""
    return explode_tags(posts).groupBy("tag").agg(count("*").alias("posts"))


def trending_tags(
    posts: DataFrame, prior_days: int = 7, min_posts: int = 2, limit: int = 10
) -> DataFrame:
    """Return each day's top tags by lift over their daily mean in the preceding `prior_days`.

    Posts are pre-aggregated, so each window partition has one row per day, even for frequent tags.
    """
    baseline_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("post_day"))
        .rangeBetween(-prior_days, -1)
    )
    scaled_count = prior_days * col("posts")
    baseline = col("prior_posts") + 1
    daily_counts = (
        explode_tags(posts, utc_date("created_at").alias("post_day"))
        .groupBy("tag", "post_day")
        .agg(count("*").alias("posts"))
        .withColumn("prior_posts", null_to_zero(F.sum("posts").over(baseline_window)))
        .filter(col("posts") >= min_posts)
    )
    order_by = [*fraction_sort_keys_desc(scaled_count, baseline), desc("posts"), "tag"]
    return top_n_per_group(
        daily_counts, ["post_day"], order_by, limit, "trend_rank"
    ).select(
        "post_day",
        "trend_rank",
        "tag",
        "posts",
        "prior_posts",
        (scaled_count / baseline).alias("lift"),
    )


def tag_cooccurrence(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Return co-occurring tag pairs with their lift (observed over expected co-occurrences)."""
    pairs = (
        count_co_occurrences(posts, "tags")
        .toDF("tag_a", "tag_b", "posts")
        .filter(col("posts") >= min_posts)
    )
    tag_totals = tag_counts(posts)
    for tag_col, count_col in (("tag_a", "posts_a"), ("tag_b", "posts_b")):
        pairs = join_lookup(pairs, tag_totals.toDF(tag_col, count_col), [tag_col])
    total_posts = posts.agg(count("*").cast("double")).scalar()
    lift = col("posts") * total_posts / (col("posts_a").cast("double") * col("posts_b"))
    return pairs.select(
        "tag_a", "tag_b", "posts", "posts_a", "posts_b", lift.alias("lift")
    )


def tag_reach(posts: DataFrame) -> DataFrame:
    """Return each tag's exact count of authored posts and approximate count of distinct authors."""
    approx_authors = hll_sketch_estimate(hll_sketch_agg("author", _HLL_LG_CONFIG_K))
    return (
        explode_tags(
            filter_authored_posts(posts).withColumn("author", xxhash64(*AUTHOR_KEY)),
            "author",
        )
        .groupBy("tag")
        .agg(count("*").alias("posts"), approx_authors.alias("approx_authors"))
    )


def frequent_keywords(posts: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return keywords that account for at least `min_share` of all keyword occurrences.

    Map-side aggregation means each task shuffles one row per distinct keyword rather than one per
    occurrence. The counts are exact.
    """
    counts = materialize(
        posts.select(explode(tokens(post_text())).alias("token"))
        .filter(is_keyword(col("token")))
        .groupBy("token")
        .agg(count("*").alias("approx_count"))
    )
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.withColumn("total_tokens", total).filter(
        col("approx_count") >= min_share * col("total_tokens")
    )


def tag_communities(
    posts: DataFrame, min_posts: int = 3, min_lift: float = 3.0
) -> DataFrame:
    """Cluster tags by label propagation, naming each community after its most frequent tag.

    Two tags share an edge if they co-occur in at least `min_posts` posts with a lift of at least
    `min_lift`, which prevents common words from merging all topics into one community. A tag with
    no edges forms a singleton community.
    """
    # Integer weights sum exactly, so tie-breaking between labels does not depend on row order.
    weight = F.round(1000 * col("posts") * log("lift")).cast("long")
    edges = (
        tag_cooccurrence(posts, min_posts)
        .filter(col("lift") >= min_lift)
        .select("tag_a", "tag_b", weight.alias("weight"))
    )
    labels = propagate_labels(to_directed_edges(materialize(edges), "tag_a", "tag_b"))
    members = (
        tag_counts(posts)
        .join(labels.withColumnRenamed("node", "tag"), "tag", "left")
        .withColumn("label", coalesce("label", "tag"))
    )
    communities = members.groupBy("label").agg(
        min_by("tag", struct(-col("posts"), "tag")).alias("community"),
        count("*").alias("community_size"),
    )
    return join_lookup(members, communities, ["label"]).select(
        "tag", "community", "community_size", "posts"
    )
