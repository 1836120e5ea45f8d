"""Audience clustering and lookalike search over the stored profiles."""

from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    sqrt,
)

from crowdlens.functions.arrays import distinct_elements
from crowdlens.functions.columns import null_to_zero
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.operators.signals import STANDARD_SIGNALS, with_parsed_signals
from crowdlens.operators.similarity import find_similar_sets
from crowdlens.operators.skew import join_lookup
from crowdlens.session import materialize


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Run k-means on the seven signals and return each profile's cluster and centroid distance."""
    signals = array(*(null_to_zero(col("signals")[name]) for name in STANDARD_SIGNALS))
    points = materialize(
        with_parsed_signals(profiles).select(*AUTHOR_KEY, signals.alias("point"))
    )
    if points.isEmpty():
        clustered = points.withColumn("cluster_no", lit(0))
    else:
        k_means = KMeans(
            k=num_clusters,
            featuresCol="point",
            predictionCol="cluster_no",
            maxIter=100,
            seed=seed,
        )
        clustered = k_means.fit(points).transform(points)
    coords = [col("point")[index] for index in range(len(STANDARD_SIGNALS))]
    centroids = clustered.groupBy("cluster_no").agg(
        array(*map(avg, coords)).alias("mean")
    )
    distance = sqrt(
        sum((coord - col("mean")[index]) ** 2 for index, coord in enumerate(coords))
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of profiles.
    return clustered.join(broadcast(centroids), "cluster_no").select(
        *AUTHOR_KEY, "cluster_no", distance.alias("distance")
    )


def lookalike_authors(
    profiles: DataFrame, threshold: Fraction = Fraction(3, 10), limit: int = 5
) -> DataFrame:
    """For each profile, return `limit` others with similar keywords, or all if there are fewer."""
    nodes = materialize(
        profiles.select(
            monotonically_increasing_id().alias("node"),
            *AUTHOR_KEY,
            distinct_elements("top_keywords").alias("words"),
        )
    )
    authors = nodes.drop("words")
    matches = find_similar_sets(nodes, threshold, limit).join(authors, "node")
    other_authors = authors.toDF("other", "other_username", "other_source")
    return join_lookup(matches, other_authors, ["other"]).select(
        *AUTHOR_KEY, "other_username", "other_source", "similarity"
    )
