"""Tests that skew-resistant operators match naive versions and split hot keys across tasks."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, spark_partition_id, when

from crowdlens.operators.ingest import decode_cycles
from crowdlens.operators.pairs import count_co_occurrences
from crowdlens.operators.skew import join_lookup, top_n_per_group, with_running_values
from crowdlens.plans.catalog import WORKED_EXAMPLES
from crowdlens.schemas import RESPONSE
from crowdlens.session import overridden
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    column,
    make_df,
    get_physical_plan,
    records,
)

# Simulate large tables: many shuffle partitions and no automatic broadcast joins.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "23",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with overridden(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in half its rows and null runs spanning whole partitions."""
    row_id = col("id")
    return spark.range(20_000).select(
        row_id,
        when(row_id % 2 == 0, 0).when(row_id % 7 != 0, row_id % 501).alias("key"),
        when(row_id % 9000 < 3000, F.hash(row_id) % 100).alias("value"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_match_window_functions(skewed, keys):
    value = col("value")
    actual = with_running_values(
        skewed, keys, ["id"], sums={"sum": value}, latest={"last": value}
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumns(
        {
            "sum": coalesce(F.sum(value).over(window), lit(0)),
            "last": last(value, ignorenulls=True).over(window),
        }
    )
    assert_same_rows(records(actual), records(expected))


def test_running_values_distribute_hot_key_across_tasks(skewed):
    counted = with_running_values(skewed, ["key"], ["id"], sums={"earlier": lit(1)})
    hot_key_rows = (
        counted.withColumn("task", spark_partition_id()).filter("key = 0").collect()
    )
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 2
    )


def test_join_to_own_aggregate_splits_skewed_partition(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, skew_join_conf):
        joined = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        aggregated = joined.groupBy("key").agg(F.sum(col("id") * col("count")))
        aggregated.collect()
    assert "skew=true" in get_physical_plan(aggregated)


def test_decoding_distributes_large_cycle_across_tasks(spark):
    responses = [
        {"cycle_id": 1, "kind": "hn_item", "request_key": str(n)} for n in range(2000)
    ]
    decoded = decode_cycles(
        make_df(spark, RESPONSE, responses), spark.range(3).toDF("cycle_id")
    )
    assert max(Counter(column(decoded, spark_partition_id())).values()) < 200


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3, "rank")
    )


def test_counts_co_occurrences_in_arrays_of_any_length(spark):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(250), size) for size in (0, 1, 2, 5, 63, 64, 65, 128, 200)
    ]
    no_pairs = [None, [None] * 70, [7, None, 7] * 30]
    df = make_df(
        spark, "items array<int>", [(basket,) for basket in [*baskets, *no_pairs]]
    )
    actual = {
        (row.a, row.b): row.together
        for row in count_co_occurrences(df, "items").collect()
    }
    assert actual == Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


@pytest.mark.parametrize(
    "name",
    [
        "author_history_features",
        "crawl_health",
        "custom_signals",
        "engagement_concentration",
        "engagement_growth",
        "ingest_posts",
        "post_edits",
        "signal_distribution",
        "subreddit_scorecard",
    ],
)
def test_results_are_independent_of_partitioning(spark, awkward_dir, name):
    assert_matches_reference_sql(
        WORKED_EXAMPLES[name](spark, awkward_dir), name, awkward_dir
    )
