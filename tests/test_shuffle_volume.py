"""Tests that large text columns are not shuffled when rows can be selected by key alone."""

from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    sha2,
    size,
)

from crowdlens.operators.ingest import decode_cycles
from crowdlens.operators.profiles import latest_profiles
from crowdlens.session import overridden
from tests.support import BASE_TIME, measure_shuffle_bytes

TEXT_BYTES = 1024


def make_synthetic_text(seed):
    parts = (sha2(concat_ws("-", seed, lit(n)), 512) for n in range(TEXT_BYTES // 128))
    return concat(*parts)


def test_only_duplicate_responses_are_shuffled(spark):
    request_key = (col("id") % 19_000).cast("string")
    actual = []
    responses = spark.range(20_000).select(
        (request_key.cast("long") % 3).alias("cycle_id"),
        lit("hn_item").alias("kind"),
        request_key.alias("request_key"),
        lit(503).alias("status"),
        make_synthetic_text(request_key).alias("payload"),
    )

    def decode() -> None:
        decoded = decode_cycles(responses, spark.range(3).toDF("cycle_id"))
        actual.extend(decoded.select("request_key", length("payload")).collect())

    assert measure_shuffle_bytes(spark, decode) < 20_000 * TEXT_BYTES / 4
    assert sorted(actual) == sorted((str(n), TEXT_BYTES) for n in range(19_000))


def test_latest_profiles_does_not_shuffle_posts_from_earlier_cycles(spark):
    row_id, actual = col("id"), []
    defaults = {"source": "reddit", "subreddit": "", "num_comments": 0, "seq": 1}
    timestamps = {"created_at": BASE_TIME, "fetched_at": BASE_TIME}
    posts = spark.range(60_000).withColumns(
        {name: lit(value) for name, value in (defaults | timestamps).items()}
        | {
            "author": floor(row_id / 10).cast("string"),
            "tags": array(make_synthetic_text(row_id)),
        }
        | {"cycle_id": row_id % 10, "score": row_id}
    )

    def collect_profiles() -> None:
        profiles = latest_profiles(posts)
        actual.extend(
            profiles.select("total_engagement", size("top_keywords")).collect()
        )

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle_bytes(spark, collect_profiles) < 60_000 * TEXT_BYTES / 2
    assert sorted(actual) == [(score, 1) for score in range(9, 60_000, 10)]
