"""Weighted hierarchical hash sharding over regions, racks and shards (based on Weil et al., 2006).

At each level, every child is scored as ln(u) / weight, where u is a hash of the key and the child's
name, and the highest score is selected. A child is therefore selected in proportion to the weight
of its subtree. Scores are independent of siblings, so a key only moves into or out of a subtree
whose weight changed.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from crowdlens.functions.columns import ColumnOrName, bind
from crowdlens.operators.skew import with_running_values
from crowdlens.session import materialize_as_table

_LEVELS = 3


class Shard(NamedTuple):
    """A leaf of the shard tree, which receives keys in proportion to its weight."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Return equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves keys only to that shard. Adding one to an existing region
    also moves keys to the region's other shards, because the weight of the whole region grows.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def _build_subtree_array(shards: Sequence[Shard], level: int) -> Column:
    """Return the nodes at `level` as a literal array of (name, weight, below) structs."""
    nodes = []
    for name, leaves in groupby(sorted(shards), key=lambda shard: shard[level]):
        leaves = list(leaves)
        subtree = (
            _build_subtree_array(leaves, level + 1)
            if level + 1 < _LEVELS
            else lit(name)
        )
        nodes.append(
            struct(
                lit(f"{level}/{name}").alias("name"),
                lit(float(sum(leaf.weight for leaf in leaves))).alias("weight"),
                subtree.alias("below"),
            )
        )
    return array(*nodes)


def assign_shard(key: ColumnOrName, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Null keys are hashed like any other key.

    Shards with weight 0 receive no keys. To co-locate identical texts, use the text as the key.
    """
    active_shards = [shard for shard in layout if shard.weight > 0]
    if not active_shards or len({shard.number for shard in layout}) < len(layout):
        raise ValueError(
            "a layout needs distinct shard numbers and some positive weight"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_node(node: Column) -> Column:
            hash_bits = shiftrightunsigned(xxhash64(key_hash, node["name"]), 11)
            score = log((hash_bits + 1) / 2.0**53) / node["weight"]
            return struct(score.alias("straw"), node["below"].alias("below"))

        subtree = _build_subtree_array(active_shards, 0)
        for _ in range(_LEVELS):
            subtree = array_max(transform(subtree, score_node))["below"]
        return subtree

    return bind(xxhash64(lit(seed), key), select_shard)


def with_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, the row's contiguous 0-based index within its shard in key order.

    Slots are computed over range partitions, so no single task has to sort a whole shard. Null keys
    sort first. Any number of rows with the same key share a shard and get consecutive slots.
    Existing `shard` and `slot` columns are replaced, and empty input gives empty output.
    """
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    # Materialize so that the tie-breaker IDs stay stable across task retries.
    assigned_df = materialize_as_table(
        df.select(
            assign_shard(key, layout, seed).alias("shard"),
            col(key).alias("key"),
            monotonically_increasing_id().alias("tie"),
            struct("*").alias("row"),
        )
    )
    indexed_df = with_running_values(
        assigned_df, ["shard"], ["key", "tie"], sums={"slot": lit(1)}
    )
    return indexed_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `with_shards` to a new directory as Parquet, partitioned by `shard`.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
