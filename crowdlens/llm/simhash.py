"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated, then partitioned into shards of bounded size so that any two within
the Hamming radius share a shard. One BK-tree is built per shard, and the table of trees is joined
to the query fingerprints. Spark broadcasts that table if its measured size is below the session's
threshold; otherwise each tree is shuffled only to the queries of its own shard.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from crowdlens.functions.columns import ColumnOrName
from crowdlens.llm.batches import apply_text_udf
from crowdlens.llm.bk_tree import BKTree
from crowdlens.llm.rows import document_identity
from crowdlens.operators.graph import connected_components
from crowdlens.operators.skew import join_lookup
from crowdlens.session import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 2**14

_HASH_SEED = 42
_SHINGLES_PER_BLOCK = 2**16
_PROBES_PER_BLOCK = 256


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(block := np.fromiter(islice(hashes, _SHINGLES_PER_BLOCK), np.uint64)):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(block)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a full text, computed over its word shingles.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text with fewer than
    `shingle_words` words forms a single shingle, and null or blank text returns 0.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> pa.Array:
        texts = batch["text"].to_pylist()
        return pa.array(
            [_simhash(doc_text, shingle_words) for doc_text in texts], pa.int64()
        )

    return apply_text_udf(compute_fingerprints, "long", text)


def _refine_masks(free_mask: int, radius: int) -> list[int]:
    """Split the free bits into radius + 1 parts and return a signed mask with each part cleared."""
    bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if free_mask >> bit & 1
    ]
    return [free_mask & ~sum(bits[part :: radius + 1]) for part in range(radius + 1)]


def _buckets(
    fingerprints_df: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Assign each `fingerprint` to several `bucket`s so that any two within `radius` share one.

    By the pigeonhole principle, two such fingerprints match on at least one of radius + 1 parts of
    their bits. Buckets larger than `max_bucket_size` are split again on the remaining free bits.
    This terminates because a bucket with b free bits holds at most 2 ** b distinct fingerprints.
    """
    fingerprint = col("fingerprint")
    free_mask = col("free")
    pending_df, masks, finished_dfs = (
        fingerprints_df.withColumn("free", lit(-1).cast("long")),
        {-1},
        [],
    )
    while True:
        submasks = {mask: _refine_masks(mask, radius) for mask in masks}
        masks = set().union(*submasks.values())
        submask_map = map_from_arrays(lit(list(submasks)), lit(list(submasks.values())))
        bucketed_df = pending_df.select(
            fingerprint, explode(submask_map[free_mask]).alias("free")
        ).withColumn("bucket", xxhash64(free_mask, fingerprint.bitwiseOR(free_mask)))
        bucket_sizes_df = bucketed_df.groupBy("bucket").count()
        oversized_df = materialize_as_table(
            bucket_sizes_df.filter(col("count") > max_bucket_size)
        )
        if oversized_df.isEmpty() or all(
            (mask % 2**64).bit_count() <= radius for mask in masks
        ):
            return reduce(DataFrame.unionByName, finished_dfs, bucketed_df).select(
                "bucket", "fingerprint"
            )
        finished_dfs.append(join_lookup(bucketed_df, oversized_df, ["bucket"], "anti"))
        to_split_df = join_lookup(bucketed_df, oversized_df, ["bucket"], "semi")
        pending_df = materialize_as_table(
            to_split_df.select(fingerprint, free_mask).distinct()
        )


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, members in zip(batch["shard"].to_pylist(), batch["members"]):
            tree = BKTree.build(members.values.to_numpy())
            row = {"shard": [shard], "values": [tree.values], "edges": [tree.edges]}
            yield pa.record_batch(row)


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets of each (src, dst) pair in place, pointing each index at its set's minimum."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(
    tree: BKTree, queries: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, preserving the connected components of the matches."""
    nodes = np.union1d(tree.values, queries)
    roots = np.arange(len(nodes))
    for start in range(0, len(queries), _PROBES_PER_BLOCK):
        for matches in tree.search(queries[start : start + _PROBES_PER_BLOCK], radius):
            _union_sets(roots, *np.searchsorted(nodes, matches))
    has_parent = nodes != nodes[roots]
    return pa.record_batch({"src": nodes[has_parent], "dst": nodes[roots[has_parent]]})


def fingerprint_components(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the connected `component` of each `fingerprint` within `max_distance` of another.

    The result is exact for any `shard_size`, which only controls the average tree size.
    """
    distinct_df = materialize_as_table(
        fingerprints_df.select("fingerprint").dropna().distinct()
    )
    buckets_df = _buckets(distinct_df, max_distance, shard_size)
    shard = pmod("bucket", lit(max(1, math.ceil(buckets_df.count() / shard_size))))
    shards_df = materialize_as_table(
        buckets_df.groupBy(shard.alias("shard")).agg(
            collect_set("fingerprint").alias("members")
        )
    )
    trees_df = materialize_as_table(
        shards_df.mapInArrow(
            _build_bk_trees, "shard long, values array<long>, edges array<long>"
        )
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["values"], batch["edges"], batch["members"]):
                values, edges, queries = (field.values.to_numpy() for field in row)
                yield _find_spanning_edges(BKTree(values, edges), queries, max_distance)

    edges_df = shards_df.join(trees_df, "shard", "left").mapInArrow(
        search_trees, "src long, dst long"
    )
    return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def near_duplicate_classes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id`, the minimum key in its component.

    Documents are connected if their `simhash` values differ in at most `max_distance` bits. Null
    and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved,
    `component_id` is null only if every key in the component is, and other columns are ignored.
    """
    fingerprints_df = materialize_as_table(
        docs.select(
            col(key).alias("key"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    components_df = fingerprint_components(fingerprints_df, max_distance)
    labelled_df = materialize_as_table(
        join_lookup(fingerprints_df, components_df, ["fingerprint"]).withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("key").alias("component_id")
    )
    result_df = join_lookup(labelled_df, component_ids_df, ["component"])
    return result_df.select(col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per class from `near_duplicate_classes`.

    The row with the minimum key is kept; a null key is kept only if its class has no other key.
    Ties between different texts are broken by text hash, and duplicate rows are reduced to one.
    """
    texts_df = docs.select(
        document_identity(key, text).alias("id"), col(text).alias("text")
    )
    classes_df = near_duplicate_classes(
        texts_df, "id", "text", shingle_words, max_distance
    )
    canonical_ids_df = classes_df.select(col("component_id").alias("id")).distinct()
    # Match the join key's type exactly so that the window and the join share a single shuffle.
    join_key = document_identity(key, text).cast(canonical_ids_df.schema["id"].dataType)
    keyed_df = docs.select(join_key.alias("id"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter(col("copy") == 1)
    return deduplicated_df.join(canonical_ids_df, "id", "semi").select("row.*")
