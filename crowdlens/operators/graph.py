"""Iterative graph algorithms over edge tables with `src` and `dst` columns.

Each iteration is a join and a partial aggregation, so no single task needs all the edges of a
high-degree node. Lineage is truncated by checkpointing to shared storage, so a run can survive
executor loss.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from crowdlens.functions.columns import null_to_zero
from crowdlens.operators.pairs import to_directed_edges
from crowdlens.operators.skew import join_lookup
from crowdlens.session import materialize, materialize_as_table

DAMPING = 0.85

# The steps between two checkpoints form one query plan, which shuffles the edges only once.
_STEPS_PER_CHECKPOINT = 6


def _join_source_state(edges: DataFrame, node_state: DataFrame) -> DataFrame:
    return join_lookup(edges, node_state.withColumnRenamed("node", "src"), ["src"])


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return each weighted edge with its damped transition probability as `share`."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    share = damping * col("weight") / col("outgoing")
    return materialize(
        join_lookup(edges, out_weights, ["src"]).select(
            "src", "dst", share.alias("share")
        )
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add each `node`'s weighted PageRank as `rank_score`, within a relative `tolerance`.

    Every node starts with a score of 1 and propagates a damped share of its initial and received
    score. Normalising the totals to 1 is equivalent to redistributing the score of dangling nodes
    uniformly. The largest gain in the last step bounds the relative error of every node's total,
    which gives the convergence criterion.
    """
    transitions = _build_transitions(edges, damping)
    dst_node = col("dst").alias("node")
    share = col("share")
    aggregations = [
        F.sum(share * (1 + null_to_zero("received"))).alias("received"),
        F.sum(share * null_to_zero("gain")).alias("gain"),
    ]
    state = transitions.groupBy(dst_node).agg(
        F.sum(share).alias("received"), F.sum(share).alias("gain")
    )
    slowest_decay = damping**_STEPS_PER_CHECKPOINT
    error, extrapolated = float("inf"), False
    while True:
        prev_state, prev_error = state, error
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = (
                _join_source_state(transitions, state)
                .groupBy(dst_node)
                .agg(*aggregations)
            )
        state = materialize(state)
        summary = state.agg(
            null_to_zero(F.max(F.abs("gain"))), null_to_zero(F.sum("received"))
        )
        error, total_received = summary.first()
        # A score is a node's total divided by the grand total, and both contribute error.
        if 2 * error <= tolerance:
            break
        if not extrapolated and error > prev_error * slowest_decay / 2:
            state = _extrapolate(prev_state, state, slowest_decay)
            extrapolated = True
    score = (1 + null_to_zero("received")) / (nodes.count() + total_received)
    return nodes.join(state, "node", "left").select(
        *nodes.columns, score.alias("rank_score")
    )


def _extrapolate(prev_state: DataFrame, state: DataFrame, decay: float) -> DataFrame:
    """Remove the error term that shrank by exactly `decay` (Haveliwala, Kamvar et al., 2003).

    This term is the score circulating in closed subgraphs, which would otherwise take dozens more
    steps to converge.
    """
    joined = state.join(prev_state.toDF("node", "old_received", "old_gain"), "node")
    extrapolated_cols = (
        ((col(name) - decay * col(f"old_{name}")) / (1 - decay)).alias(name)
        for name in ("received", "gain")
    )
    return joined.select("node", *extrapolated_cols)


def personalised_page_rank(
    seeds: DataFrame,
    edges: DataFrame,
    score_cols: Sequence[str],
    num_steps: int,
    damping: float = DAMPING,
) -> DataFrame:
    """Run personalised PageRank for a fixed number of steps on several score columns at once.

    `seeds` holds the initial scores of each seed `node`. In each step, every node sends its scores
    along its weighted edges. Its new scores are the damped incoming scores plus `1 - damping` times
    its initial ones. A score that has not reached a node is null or 0.
    """
    transitions = _build_transitions(edges, damping)
    restart = seeds.select(
        "node", *((col(name) * (1 - damping)).alias(name) for name in score_cols)
    )
    contribution_cols = [
        col("dst").alias("node"),
        *((col(n) * col("share")).alias(n) for n in score_cols),
    ]
    totals = [F.sum(name).alias(name) for name in score_cols]
    state = seeds
    for step in range(1, num_steps + 1):
        contributions = _join_source_state(transitions, state).select(
            *contribution_cols
        )
        state = contributions.unionByName(restart).groupBy("node").agg(*totals)
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
    return state


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected `component`.

    The graph is contracted until no edges remain. Each node picks as its parent the neighbour, or
    itself, with the lowest hash, then merges into its grandparent. Hashes are effectively random,
    so even a long chain contracts in a logarithmic number of steps.
    """

    def canonicalize_edges(df: DataFrame) -> DataFrame:
        pairs = df.select(
            least("src", "dst").alias("a"), greatest("src", "dst").alias("b")
        )
        return materialize(pairs.filter(col("a") != col("b")).distinct())

    merges = []
    remaining = canonicalize_edges(edges)
    while not remaining.isEmpty():
        parents = (
            to_directed_edges(remaining)
            .select(col("src").alias("node"), explode(array("src", "dst")).alias("via"))
            .groupBy("node")
            .agg(min_by("via", xxhash64("via")).alias("via"))
        )
        grandparents = join_lookup(parents, parents.toDF("via", "into"), ["via"])
        merges.append(materialize_as_table(grandparents.select("node", "into")))
        remapped = join_lookup(remaining, merges[-1].toDF("a", "src"), ["a"])
        remaining = canonicalize_edges(
            join_lookup(remapped, merges[-1].toDF("b", "dst"), ["b"])
        )

    labels = (merges.pop() if merges else remaining).toDF("node", "component")
    for merge in reversed(merges):
        resolved = join_lookup(merge, labels.toDF("into", "component"), ["into"])
        labels = resolved.select(
            "node", coalesce("component", "into").alias("component")
        )
    return labels


def propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign a community `label` to each `node` of a symmetric weighted graph.

    Each node adopts the label with the highest total weight among its neighbours until convergence
    (Raghavan, Albert and Kumara, 2007). It votes for its own label with its maximum edge weight,
    and ties go to the smallest label. Synchronous updates either converge or oscillate forever.
    Once oscillation is detected, only half of the nodes, chosen by hash, update in each step.
    """
    self_votes = edges.groupBy("src").agg(F.max("weight").alias("weight"))
    vote_edges = materialize_as_table(
        edges.unionByName(self_votes.withColumn("dst", col("src")))
    )
    dst_node = col("dst").alias("node")
    negated_weight = (-F.sum("weight")).alias("against")
    top_label = F.min(struct("against", "label"))["label"].alias("wanted")
    label = col("label")
    proposed_label = col("wanted")
    labels = vote_edges.filter("src = dst").selectExpr(
        "src AS node", "src AS label", "src AS former"
    )
    is_oscillating = False
    for step in count():
        votes = (
            _join_source_state(vote_edges, labels)
            .groupBy(dst_node, "label")
            .agg(negated_weight)
        )
        proposals = materialize_as_table(
            votes.groupBy("node").agg(top_label).join(labels, "node")
        )
        num_changed, num_changed_from_prev = proposals.agg(
            count_if(proposed_label != label), count_if(proposed_label != col("former"))
        ).first()
        if not num_changed:
            return proposals.select("node", "label")
        is_oscillating = is_oscillating or not num_changed_from_prev
        should_update = xxhash64("node", lit(step)) > 0 if is_oscillating else lit(True)
        next_label = when(should_update, proposed_label).otherwise(label)
        labels = proposals.select(
            "node", next_label.alias("label"), label.alias("former")
        )
