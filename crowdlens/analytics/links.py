"""Reports on shared links and the author graph built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from crowdlens.functions.columns import null_to_zero, integer_divide
from crowdlens.functions.scores import engagement
from crowdlens.functions.text import link_host
from crowdlens.functions.times import SECOND, micros_between
from crowdlens.operators.graph import connected_components, page_rank
from crowdlens.operators.posts import filter_authored_posts, has_author
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.operators.skew import join_lookup
from crowdlens.session import materialize


def _has_link() -> Column:
    return col("url") != ""


def cross_source_links(posts: DataFrame) -> DataFrame:
    """Return links posted on multiple sources, with the first source and the lag to the second."""
    first_source_post = col("debuts")[0]
    second_source_post = col("debuts")[1]
    lag_us = micros_between(
        first_source_post["created_at"], second_source_post["created_at"]
    )
    return (
        posts.filter(_has_link())
        .groupBy("url", "source")
        .agg(
            count("*").alias("posts"),
            F.sum(engagement()).alias("total_engagement"),
            F.min(struct("created_at", "id", "source")).alias("debut"),
        )
        .groupBy("url")
        .agg(
            F.sum("posts").alias("posts"),
            count("*").alias("sources"),
            F.sum("total_engagement").alias("total_engagement"),
            # The array has one entry per source, regardless of how often the link was posted.
            sort_array(collect_list("debut")).alias("debuts"),
        )
        .filter(col("sources") > 1)
        .withColumns(
            {
                "first_post_id": first_source_post["id"],
                "first_source": first_source_post["source"],
                "lag_seconds": integer_divide(lag_us, lit(SECOND)),
            }
        )
        .drop("debuts")
    )


def link_domains(posts: DataFrame) -> DataFrame:
    """Aggregate posts, distinct links, distinct authors and engagement per source and link host."""
    return (
        posts.withColumn("host", link_host("url"))
        .filter(col("host") != "")
        .groupBy("source", "host")
        .agg(
            count("*").alias("posts"),
            count_distinct("url").alias("links"),
            count_distinct(when(has_author(), col("author"))).alias("authors"),
            F.sum(engagement()).alias("total_engagement"),
        )
    )


def _build_link_graph(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (nodes, edges) for the repost graph, with a numeric node id per link author.

    Edges point from each reposter of a link to its first poster, so the edge count per link is
    linear in its authors rather than quadratic. An edge's weight is the number of links reposted.
    """
    link_posts = filter_authored_posts(posts.filter(_has_link()))
    nodes = materialize(
        link_posts.select(*AUTHOR_KEY)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    author_links = materialize(
        join_lookup(link_posts, nodes, AUTHOR_KEY)
        .groupBy("url", col("node").alias("src"))
        .agg(F.min(struct("created_at", "id")).alias("debut"))
    )
    first_posters = (
        author_links.groupBy("url")
        .agg(min_by("src", "debut").alias("dst"), count("*").alias("posters"))
        .filter(col("posters") > 1)
    )
    edges = (
        join_lookup(author_links, first_posters, ["url"], "inner")
        .filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return nodes, materialize(edges)


def author_influence_rank(posts: DataFrame) -> DataFrame:
    """Compute each link author's in-degree (`followers`) and PageRank in the repost graph."""
    nodes, edges = _build_link_graph(posts)
    in_degrees = edges.groupBy(col("dst").alias("node")).count()
    return (
        page_rank(nodes, edges)
        .join(in_degrees, "node", "left")
        .select(*AUTHOR_KEY, null_to_zero("count").alias("followers"), "rank_score")
    )


def link_sharing_groups(posts: DataFrame) -> DataFrame:
    """Group link authors into connected components, each identified by its smallest author key."""
    nodes, edges = _build_link_graph(posts)
    members = materialize(
        nodes.join(connected_components(edges), "node", "left").select(
            *AUTHOR_KEY, coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min(struct("source", "username")).alias("least"),
        count("*").alias("group_size"),
    )
    return join_lookup(members, groups, ["component"]).select(
        *AUTHOR_KEY,
        col("least.source").alias("group_source"),
        col("least.username").alias("group_username"),
        "group_size",
    )
