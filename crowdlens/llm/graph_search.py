"""Batched greedy beam search over a nearest-neighbour graph.

Each distinct query vector (a probe) keeps a beam of the best nodes seen so far. In each iteration,
every probe expands its best unexpanded nodes, and a probe finishes once its whole beam has been
expanded. Probes are shuffled to the blocks that contain their candidates, so a task holds only one
block of vectors in memory at a time and nothing is broadcast.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from crowdlens.llm.batches import (
    bounded_slices,
    enumerate_lists,
    flatten_list_array,
    list_array,
    sizes_to_offsets,
    struct_array,
)
from crowdlens.llm.neighbour_graph import (
    BLOCK_BITS,
    NeighbourGraph,
    as_matrix,
    node_block_id,
    select_valid_vectors,
)
from crowdlens.llm.rows import write_step
from crowdlens.operators.skew import join_lookup, top_n_per_group
from crowdlens.session import materialize_as_table

# The loss is the negated inner product, so an ascending sort puts the best entries first.
_BEAM_ENTRIES_TYPE = "array<struct<loss: double, node: long>>"
_VALUES_PER_MATMUL = 2**17


def _split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each probe's sorted candidates by block, emitting one row per (probe, block) pair."""
    for batch in batches:
        sizes = np.diff(flatten_list_array(batch["candidates"])[1])
        for probes in (batch[row_slice] for row_slice in bounded_slices(sizes, 2**15)):
            candidates, offsets = flatten_list_array(probes["candidates"])
            probe_indices = enumerate_lists(np.diff(offsets))[0]
            block_ids = candidates >> BLOCK_BITS
            group_starts = np.flatnonzero(
                np.diff(probe_indices, prepend=-1) | np.diff(block_ids, prepend=-1)
            )
            yield (
                probes.drop_columns("candidates")
                .take(probe_indices[group_starts])
                .append_column(
                    "candidates",
                    list_array(candidates, np.append(group_starts, len(block_ids))),
                )
                .append_column("block", pa.array(block_ids[group_starts]))
            )


def _score_requests(requests: pa.RecordBatch, block: np.ndarray) -> pa.RecordBatch:
    """Score candidates and return `entries` for those with loss <= the probe's `bar` threshold."""
    candidates, offsets = flatten_list_array(requests["candidates"])
    probe_indices, _ = enumerate_lists(np.diff(offsets))
    probes = as_matrix(requests["vector"], block.shape[1]).astype(float)
    losses = np.empty(len(probe_indices))
    chunk_size = max(1, _VALUES_PER_MATMUL // block.shape[1])
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(probe_indices), chunk_size)
    ):
        vectors = block[candidates[chunk] % 2**BLOCK_BITS]
        losses[chunk] = -np.einsum("ij,ij->i", probes[probe_indices[chunk]], vectors)
    keep_mask = losses <= requests["bar"].fill_null(np.inf).to_numpy()[probe_indices]
    matched_indices, sizes = np.unique(probe_indices[keep_mask], return_counts=True)
    entries = list_array(
        struct_array(loss=losses[keep_mask], node=candidates[keep_mask]),
        sizes_to_offsets(sizes),
    )
    return pa.record_batch(
        {"probe": requests["probe"].take(matched_indices), "entries": entries}
    )


def _score_candidates(
    probes: DataFrame, blocks: DataFrame, dimensions: int
) -> DataFrame:
    """Shuffle probes to their candidates' blocks for scoring, then collect `entries` per probe."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_starts = np.flatnonzero(
                batch["vectors"].is_valid().to_numpy(zero_copy_only=False)
            )
            for start, stop in pairwise(np.unique([0, *block_starts, len(batch)])):
                if start in block_starts:
                    block = as_matrix(
                        batch["vectors"][start].values, dimensions
                    ).astype(float)
                yield _score_requests(batch[start:stop], block)

    requests = probes.mapInArrow(
        _split_by_block, probes.withColumn("block", col("probe")).schema
    )
    return (
        blocks.unionByName(requests, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", isnull("vectors"))
        .mapInArrow(score_partition, f"probe long, entries {_BEAM_ENTRIES_TYPE}")
        .groupBy("probe")
        .agg(flatten(collect_list("entries")).alias("entries"))
    )


def _init_beams(graph: NeighbourGraph, queries: DataFrame, width: int) -> DataFrame:
    """Create an empty beam for each distinct query vector.

    The initial `candidates` are `width` consecutive nodes, plus the query's own node if it has one.
    """
    start_node = pmod(xxhash64("vector"), lit(graph.size))
    entry_points = transform(
        sequence(start_node, start_node + width - 1), lambda node: node % graph.size
    )
    probes = queries.select("vector").distinct().join(graph.vectors, "vector", "left")
    # Materialize the probes so their generated ids stay stable across task retries.
    return materialize_as_table(
        probes.select(
            monotonically_increasing_id().alias("probe"),
            "vector",
            array().cast(_BEAM_ENTRIES_TYPE).alias("beam"),
            array().cast("array<long>").alias("opened"),
            array_compact(array_append(entry_points, col("node"))).alias("candidates"),
        )
    )


def _run_beam_search(
    graph: NeighbourGraph, queries: DataFrame, width: int, nodes_per_step: int
) -> DataFrame:
    """Return each distinct query `vector` with its `beam` once no neighbour can improve it."""
    sorted_vectors = sort_array(collect_list(struct("node", "vector")))["vector"]
    blocks = graph.vectors.groupBy(node_block_id("node")).agg(
        sorted_vectors.alias("vectors")
    )
    blocks = materialize_as_table(blocks)
    max_loss = get("beam.loss", width - 1).alias("bar")
    new_candidates = sort_array(array_except("candidates", "beam.node")).alias(
        "candidates"
    )
    merged_beam = F.slice(sort_array(concat("beam", "entries")), 1, width)
    frontier = F.slice(array_except("beam.node", "opened"), 1, nodes_per_step)

    active = _init_beams(graph, queries, width)
    finished = []
    to_score = active
    while True:
        scored = _score_candidates(
            to_score.select("probe", "vector", max_loss, new_candidates),
            blocks,
            graph.dimensions,
        )
        beams = write_step(
            active.join(scored, "probe", "left").select(
                "probe", "vector", coalesce(merged_beam, "beam").alias("beam"), "opened"
            )
        )
        finished.append(beams.filter(size(frontier) == 0))
        unfinished = beams.filter(size(frontier) > 0)
        if unfinished.isEmpty():
            return reduce(DataFrame.union, finished)
        frontier_nodes = unfinished.select("probe", explode(frontier).alias("node"))
        neighbours = (
            join_lookup(frontier_nodes, graph.links, ["node"])
            .groupBy("probe")
            .agg(flatten(collect_list("links")).alias("candidates"))
        )
        expanded = concat(array_intersect("opened", "beam.node"), frontier)
        active = unfinished.withColumn("opened", expanded)
        to_score = unfinished.join(neighbours, "probe")


def _select_top_k(graph: NeighbourGraph, beams: DataFrame, k: int) -> DataFrame:
    """Return each beam's `vector` with its top `k` rows as `best`.

    Among duplicate vectors, only the `k` smallest ids are considered.
    """

    def is_within_cutoff(entry: Column) -> Column:
        return entry["loss"] <= coalesce(get("beam", k - 1)["loss"], entry["loss"])

    smallest_ids = top_n_per_group(graph.members, ["node"], ["vec_id"], k, "place")
    candidates = beams.select("probe", inline(F.filter("beam", is_within_cutoff)))
    ranked = sort_array(collect_list(struct("loss", "vec_id")))
    top_k = (
        join_lookup(candidates, smallest_ids, ["node"])
        .groupBy("probe")
        .agg(F.slice(ranked, 1, k).alias("best"))
    )
    return beams.join(top_k, "probe").select("vector", "best")


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    width: int = 192,
    nodes_per_step: int = 96,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query, by maximum inner product.

    Each row has a `query_id`, a 1-based `rank`, a `vec_id` and a `score`, which is computed from
    the original vectors in double precision. Ties are broken by the smaller id, and the row with
    the query's own id is excluded. A larger beam `width` improves recall, and a larger
    `nodes_per_step` reduces the number of iterations.

    Queries are validated as in `build_neighbour_graph`; excluded queries produce no rows.
    """
    valid_queries = select_valid_vectors(
        queries, key_col, vector_col
    ).withColumnRenamed("vec_id", "query_id")
    if not graph.size:
        graph = graph._replace(size=1)
        valid_queries = valid_queries.limit(0)
    valid_queries = materialize_as_table(valid_queries)
    results = _select_top_k(
        graph,
        _run_beam_search(graph, valid_queries, max(width, k + 1), nodes_per_step),
        k + 1,
    )
    non_self_matches = F.filter("best", lambda row: row["vec_id"] != col("query_id"))
    return (
        join_lookup(valid_queries, results, ["vector"])
        .select(
            "query_id",
            posexplode(F.slice(non_self_matches, 1, k)).alias("place", "row"),
        )
        .select(
            "query_id",
            (col("place") + 1).alias("rank"),
            "row.vec_id",
            (0 - col("row.loss")).alias("score"),
        )
    )
