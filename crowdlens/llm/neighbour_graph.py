"""Build an approximate k-nearest-neighbour graph by inner product, using NN-descent.

A neighbour's neighbour is likely a neighbour (Dong, Charikar and Li, 2011). Starting from random
edges, each iteration joins the graph with its reverse to get every node's neighbourhood, joins in
the vectors, and compares the members of each neighbourhood pairwise (the local join). Only pairs
involving a new edge are compared, and each node keeps its top-k neighbours.

The cost is linear in the number of nodes. Identical vectors are deduplicated into one node, and a
hub's incoming edges are sampled, so neighbourhood size is bounded in terms of the degree.
Neighbourhoods are processed in groups (the `team` column) sized to fit in a task's memory. A vector
is shuffled once to each group that needs it, so at most once per neighbourhood it belongs to.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from crowdlens.llm.batches import (
    enumerate_lists,
    flatten_list_array,
    list_array,
    sizes_to_offsets,
)
from crowdlens.llm.rows import write_step
from crowdlens.operators.skew import join_lookup, top_n_per_group, with_running_values
from crowdlens.session import materialize_as_table

# Nodes whose IDs differ only in this many low-order bits belong to the same block.
BLOCK_BITS = 11

# Maximum total number of vector components in one group of neighbourhoods.
_VALUES_PER_GROUP = 2**25
_NEIGHBOURHOODS_PER_MATMUL = 128
_MAX_PENDING_PAIRS = 2**20
_NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, scores array<double>"


class NeighbourGraph(NamedTuple):
    """An index of `size` distinct vectors, with node IDs assigned from 0 in random order.

    `vectors` maps each `node` to its `vector`, `links` holds each node's adjacency list in its
    `links` column, and `members` maps each `vec_id` to its node.
    """

    vectors: DataFrame
    links: DataFrame
    members: DataFrame
    size: int
    dimensions: int


def select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Select `vec_id` and `vector` from valid rows, keeping the greatest vector for each ID."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col(key).isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    by_id = df.filter(is_valid).groupBy(col(key).alias("vec_id"))
    return by_id.agg(F.max(vector).alias("vector"))


def node_block_id(node: str) -> Column:
    """Return the ID of the block that a node belongs to."""
    return shiftright(node, BLOCK_BITS).alias("block")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `dimensions` columns."""
    values, offsets = flatten_list_array(vectors)
    sizes = np.diff(offsets)
    mask = np.arange(sizes.max(initial=dimensions)) < sizes[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix[:, :dimensions]


class _Pairs(NamedTuple):
    """Scored edges from source nodes (`owners`) to target nodes (`others`)."""

    owners: np.ndarray = np.zeros(0, np.int64)
    others: np.ndarray = np.zeros(0, np.int64)
    scores: np.ndarray = np.zeros(0)

    @classmethod
    def joined(cls, *parts: "_Pairs") -> "_Pairs":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indices: np.ndarray) -> "_Pairs":
        return _Pairs(*(column[indices] for column in self))

    def best(self, limit: int) -> np.ndarray:
        """Return indices of the top distinct edges per source, by source then descending score."""
        sources = self.owners - self.owners.min(initial=2**62)
        edge_keys = sources * (self.others.max(initial=0) + 1) + self.others
        distinct = np.unique(edge_keys, return_index=True)[1]
        ranked = distinct[np.lexsort((-self.scores[distinct], sources[distinct]))]
        return ranked[enumerate_lists(np.bincount(sources[ranked]))[1] < limit]

    def as_lists(self) -> dict[str, np.ndarray | pa.Array]:
        """Convert to one adjacency list per source. Edges must already be sorted by source."""
        nodes, sizes = np.unique(self.owners, return_counts=True)
        offsets = sizes_to_offsets(sizes)
        lists = {"neighbours": self.others, "scores": self.scores}
        return {"node": nodes} | {
            name: list_array(flat, offsets) for name, flat in lists.items()
        }


def _top_incoming_links(
    edges: DataFrame, order_by: list[Column], limit: int
) -> DataFrame:
    """Keep the first `limit` incoming edges per `node` by `order_by`, breaking ties by `source`."""
    return top_n_per_group(edges, ["node"], [*order_by, col("source")], limit, "place")


def _build_neighbourhoods(
    graph: DataFrame, degree: int, seed: int, n_groups: int
) -> DataFrame:
    """Build a neighbourhood for each node that has a new edge.

    `members` holds the node and its adjacent nodes, with the `n_fresh` new ones first.
    """
    edges = graph.select(
        col("node").alias("source"),
        F.size("fresh").alias("n_fresh"),
        posexplode(array_union("fresh", "neighbours")).alias("position", "node"),
    ).select("source", "node", (col("position") < col("n_fresh")).alias("is_fresh"))
    sampled = _top_incoming_links(
        edges, [xxhash64("source", "node", lit(seed))], degree
    )
    incoming = sampled.groupBy("node").agg(
        collect_list(when(col("is_fresh"), col("source"))).alias("fresh_sources"),
        collect_list("source").alias("sources"),
    )
    new_members = array_union("fresh", coalesce("fresh_sources", array()))
    other_members = concat(array("node"), "neighbours", coalesce("sources", array()))
    return (
        graph.join(incoming, "node", "left")
        .select(
            (col("node") % n_groups).alias("team"),
            array_union(new_members, other_members).alias("members"),
            F.size(new_members).alias("n_fresh"),
        )
        .filter(col("n_fresh") > 0)
    )


def _local_join(
    neighbourhoods: pa.Table, lookup: pa.Table, degree: int, dimensions: int
) -> pa.Table:
    """Return each member's top candidate neighbours that exceed its score threshold (`bar`)."""
    lookup = lookup.sort_by("node")
    nodes = lookup["node"].to_numpy()
    vectors = as_matrix(lookup["vector"], dimensions)
    thresholds = lookup["bar"].fill_null(-np.inf).to_numpy()
    members, offsets = flatten_list_array(neighbourhoods["members"])
    sizes = np.diff(offsets)
    positions = np.arange(sizes.max())
    is_member = positions < sizes[:, None]
    is_new = positions < neighbourhoods["n_fresh"].to_numpy()[:, None]
    indices = np.zeros(is_member.shape, np.int64)
    indices[is_member] = np.searchsorted(nodes, members)

    top_pairs, pending = _Pairs(), []
    for start in range(0, len(indices), _NEIGHBOURHOODS_PER_MATMUL):
        batch = slice(start, start + _NEIGHBOURHOODS_PER_MATMUL)
        batch_vectors = vectors[indices[batch]].astype(float)
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        is_new_pair = (
            is_new[batch, :, None]
            & is_member[batch, None, :]
            & (positions[:, None] != positions)
        )
        improves = (is_new_pair | is_new_pair.transpose(0, 2, 1)) & (
            scores > thresholds[indices[batch], None]
        )
        row, src, dst = np.nonzero(improves)
        pending.append(
            _Pairs(indices[batch][row, src], indices[batch][row, dst], scores[improves])
        )
        if (
            batch.stop >= len(indices)
            or sum(len(p.owners) for p in pending) > _MAX_PENDING_PAIRS
        ):
            pairs = _Pairs.joined(top_pairs, *pending)
            top_pairs, pending = pairs.take(pairs.best(degree)), []
    return pa.table(
        _Pairs(
            nodes[top_pairs.owners], nodes[top_pairs.others], top_pairs.scores
        ).as_lists()
    )


def _keep_best(batches: Iterator[pa.RecordBatch], degree: int) -> pa.RecordBatch:
    """Merge a block's lists into the top `degree` neighbours per node, in one streaming pass.

    Neighbours that appear only in candidate rows (`is_offer`) are also listed in `fresh`.
    """
    top_pairs, existing = _Pairs(), [_Pairs()]
    for batch in batches:
        neighbours, offsets = flatten_list_array(batch["neighbours"])
        scores, _ = flatten_list_array(batch["scores"])
        rows, _ = enumerate_lists(np.diff(offsets))
        batch_pairs = _Pairs(batch["node"].to_numpy()[rows], neighbours, scores)
        existing.append(
            batch_pairs.take(~batch["is_offer"].to_numpy(zero_copy_only=False)[rows])
        )
        pairs = _Pairs.joined(top_pairs, batch_pairs)
        top_pairs = pairs.take(pairs.best(degree))

    def edge_keys(pairs: _Pairs) -> np.ndarray:
        return pairs.others << BLOCK_BITS | pairs.owners % 2**BLOCK_BITS

    new_pairs = top_pairs.take(
        ~np.isin(edge_keys(top_pairs), edge_keys(_Pairs.joined(*existing)))
    )
    lists = top_pairs.as_lists()
    offsets = np.append(
        np.searchsorted(new_pairs.owners, lists["node"]), len(new_pairs.owners)
    )
    return pa.record_batch(lists | {"fresh": list_array(new_pairs.others, offsets)})


def _refine_graph(
    graph: DataFrame,
    neighbourhoods: DataFrame,
    vectors: DataFrame,
    degree: int,
    dimensions: int,
) -> DataFrame:
    """Run the local join on every neighbourhood and merge the candidates into the graph."""

    def find_candidates(group: pa.Table, lookup: pa.Table) -> pa.Table:
        return _local_join(group, lookup, degree, dimensions)

    def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _keep_best(batches, degree)

    thresholds = graph.select("node", get("scores", degree - 1).alias("bar"))
    group_nodes = neighbourhoods.select(
        col("team").alias("asker"), explode("members").alias("node")
    )
    lookup = join_lookup(
        group_nodes.distinct(), vectors.join(thresholds, "node", "left"), ["node"]
    )
    cogrouped = neighbourhoods.groupBy("team").cogroup(lookup.groupBy("asker"))
    candidates = cogrouped.applyInArrow(find_candidates, _NEIGHBOUR_LIST_SCHEMA)
    return (
        graph.select(*candidates.columns, lit(False).alias("is_offer"))
        .union(candidates.withColumn("is_offer", lit(True)))
        .groupBy(node_block_id("node"))
        .applyInArrow(merge_block, f"{_NEIGHBOUR_LIST_SCHEMA}, fresh array<long>")
    )


def _init_random_graph(
    vectors: DataFrame, size: int, degree: int, seed: int
) -> DataFrame:
    """Initialize each node with an empty neighbour list and random candidates in `fresh`."""
    node = col("node")
    hashes = (xxhash64(node, lit(seed), lit(i)) for i in range(1 + degree // 3))
    candidates = (
        (node + 1 + pmod(h, lit(max(size - 1, 1)))) % max(size, 1) for h in hashes
    )
    return vectors.select(
        node,
        array().cast("array<long>").alias("neighbours"),
        array().cast("array<double>").alias("scores"),
        array_distinct(array(*candidates)).alias("fresh"),
    )


def _build_search_links(graph: DataFrame, degree: int) -> DataFrame:
    """Combine each node's neighbours with its `degree` nearest reverse neighbours."""
    edges = graph.select(
        col("node").alias("source"), inline(arrays_zip("neighbours", "scores"))
    ).withColumnRenamed("neighbours", "node")
    nearest = _top_incoming_links(edges, [desc("scores")], degree)
    incoming = nearest.groupBy("node").agg(collect_list("source").alias("sources"))
    adjacent = array_union("neighbours", coalesce("sources", array()))
    return graph.join(incoming, "node", "left").select("node", adjacent.alias("links"))


def build_neighbour_graph(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    degree: int = 32,
    tolerance: float = 0.1,
    seed: int = 0,
) -> NeighbourGraph:
    """Build a graph index with `degree` neighbours for each distinct vector.

    NN-descent stops once an iteration replaces at most a `tolerance` fraction of all edges. Edges
    only ever improve, so convergence is guaranteed. The graph does not depend on the partitioning.

    Rows are dropped if the ID is null or the vector is null, all zeros, or has a null or non-finite
    component. Duplicate IDs are indexed once, using their greatest vector. Shorter vectors are
    treated as zero-padded. Other columns are ignored, and empty input produces an empty graph.
    """
    valid_df = materialize_as_table(select_valid_vectors(df, key, vector))
    distinct_df = valid_df.select("vector").distinct()
    hash_order = [xxhash64("vector"), "vector"]
    vectors = materialize_as_table(
        with_running_values(distinct_df, [], hash_order, {"node": lit(1)})
    )
    size, dimensions = vectors.agg(count("*"), F.max(F.size("vector"))).first()

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    graph = _init_random_graph(vectors, size, degree, seed)
    sample_seed = seed
    while (
        size > 1
        and graph.agg(F.sum(F.size("fresh"))).first()[0] > tolerance * size * degree
    ):
        sample_seed += 1
        n_groups = max(
            parallelism,
            math.ceil(size * (2 * degree + 1) * dimensions / _VALUES_PER_GROUP),
        )
        neighbourhoods = write_step(
            _build_neighbourhoods(graph, degree, sample_seed, n_groups).repartition(
                "team"
            )
        )
        graph = write_step(
            _refine_graph(graph, neighbourhoods, vectors, degree, dimensions)
        )
    members = join_lookup(valid_df, vectors, ["vector"]).select("node", "vec_id")
    links = materialize_as_table(_build_search_links(graph, degree))
    return NeighbourGraph(vectors, links, members, size, dimensions or 0)
