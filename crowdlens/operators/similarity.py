"""Exact set-similarity self-join with a per-set match limit, avoiding an all-pairs comparison.

With words sorted by ascending frequency, two similar sets share one word in a short prefix, two in
a slightly longer prefix, and so on (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Sets are
bucketed by prefix word. Small buckets are searched exhaustively. Large buckets are split
recursively by the next shared word until they are small or all their members have enough matches.

Splitting only misses pairs that share no further word. If the bucket's words alone put such a pair
at or above the threshold, they do so for any smaller set too, so every member of a large bucket is
also compared with the bucket's smallest sets.

Each level multiplies a set's entries, so Spark splits a bucket only until it fits in one task.
Deeper levels run locally in that task, so their entries and candidate pairs are never shuffled.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from crowdlens.functions.columns import integer_divide
from crowdlens.operators.bucket_search import search_buckets
from crowdlens.operators.skew import join_lookup, top_n_per_group
from crowdlens.session import materialize_as_table


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    limit: int,
    bucket_limit: int = 384,
    task_limit: int = 200_000,
) -> DataFrame:
    """Return `limit` matches per `node`, or all if it has fewer. Its `words` must be distinct.

    A match is an `other` node whose Jaccard `similarity` is at least `threshold`.
    `bucket_limit` trades recursion depth against work per level, and `task_limit` is the
    approximate maximum number of bucket members per task. Neither affects completeness.
    """
    encoded = materialize_as_table(_encode_words_by_frequency(sets))
    parents = encoded.withColumns(
        {"bucket": lit(0).cast("long"), "used": lit(0), "searching": lit(True)}
    )
    result = encoded.select(
        "node", col("node").alias("other"), lit(0.0).alias("similarity")
    )
    result, level = result.limit(0), 1
    min_shards = 2 * sets.sparkSession.sparkContext.defaultParallelism

    def search_shard(shard: pa.Table) -> pa.Table:
        return search_buckets(shard, level, threshold, limit, bucket_limit)

    while True:
        entries = _split_buckets(parents, level, threshold)
        num_blocks = ceil(count("*") / task_limit).alias("blocks")
        oversized = materialize_as_table(
            entries.groupBy("bucket").agg(num_blocks).filter("blocks > 1")
        )
        num_shards = max(min_shards, entries.count() // task_limit)
        task_entries = (
            entries
            if oversized.isEmpty()
            else _split_into_blocks(entries, oversized, limit)
        )
        matches = (
            task_entries.drop("size")
            .withColumn("team", pmod("bucket", lit(num_shards)))
            .groupBy("team")
            .applyInArrow(search_shard, result.schema.simpleString())
            .union(result)
            .repartition("node")
            .distinct()
        )
        top_matches = top_n_per_group(
            matches, ["node"], [desc("similarity"), "other"], limit, "rank"
        )
        top_matches = materialize_as_table(top_matches)
        result = top_matches.drop("rank")
        if task_entries is entries:
            return result
        completed_nodes = top_matches.filter(col("rank") == limit).select(
            "node", "rank"
        )
        oversized_entries = materialize_as_table(
            join_lookup(entries, oversized, ["bucket"], "semi")
            .join(completed_nodes, "node", "left")
            .withColumn("searching", isnull("rank"))
        )
        active_buckets = (
            oversized_entries.filter("searching").select("bucket").distinct()
        )
        parents, level = (
            join_lookup(oversized_entries, active_buckets, ["bucket"], "semi"),
            level + 1,
        )


def _encode_words_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode words as integer ids in ascending frequency order, add `size` and drop empty sets."""
    node_words = sets.select("node", explode("words").alias("word"))
    word_counts = node_words.groupBy("word").count().orderBy("count", "word")
    word_id = monotonically_increasing_id().alias("number")
    vocabulary = materialize_as_table(word_counts.select("word", word_id))
    sorted_ids = sort_array(collect_list("number"))
    return (
        join_lookup(node_words, vocabulary, ["word"])
        .repartition("node")
        .groupBy("node")
        .agg(sorted_ids.alias("words"), count("*").cast("int").alias("size"))
    )


def _split_buckets(parents: DataFrame, level: int, threshold: Fraction) -> DataFrame:
    """Extend each entry's bucket key with every candidate for a match's `level`-th shared word."""
    size, offset = col("size"), col("used")
    min_overlap = integer_divide(
        size * threshold.numerator + threshold.denominator - 1,
        lit(threshold.denominator),
    )
    prefix_length = (size - greatest(min_overlap, lit(level)) + level).cast("int")
    next_words = F.slice("words", offset + 1, greatest(prefix_length - offset, lit(0)))
    return parents.select("*", posexplode(next_words).alias("skipped", "word")).select(
        "node",
        "size",
        "words",
        "searching",
        xxhash64("bucket", "word").alias("bucket"),
        (offset + col("skipped") + 1).alias("used"),
    )


def _split_into_blocks(
    entries: DataFrame, oversized: DataFrame, limit: int
) -> DataFrame:
    """Salt each oversized bucket into `blocks`, replicating its smallest sets to every block.

    This resolves clusters of near-duplicates early, before further splitting multiplies them.
    """
    salt = pmod(xxhash64("node", "bucket"), coalesce("blocks", lit(1)))
    salted = join_lookup(entries, oversized, ["bucket"]).withColumn("block", salt)
    oversized_entries = salted.dropna(subset="blocks")
    replicas = (
        top_n_per_group(
            oversized_entries, ["bucket"], ["size", "node"], limit + 1, "rank"
        )
        .withColumn("host", explode(sequence(lit(0), col("blocks") - 1)))
        .filter(col("host") != col("block"))
        .withColumns({"block": col("host"), "searching": lit(False)})
    )
    return (
        salted.union(replicas.select(*salted.columns))
        .withColumn("bucket", xxhash64("bucket", "block"))
        .select(*entries.columns)
    )
