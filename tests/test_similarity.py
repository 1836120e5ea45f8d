"""Tests for Jaccard similarity search against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from crowdlens.operators.similarity import find_similar_sets
from crowdlens.plans.models import lookalike_authors
from crowdlens.session import overridden
from tests.support import measure_shuffle_bytes, make_df, read_table_rows


def assert_matches_valid_and_complete(
    actual: list[tuple], sets: dict, threshold: Fraction, limit: int
) -> None:
    """Assert there are no false positives and each set has all its matches, up to `limit`."""
    matches = defaultdict(list)
    for node, other, similarity in actual:
        matches[node].append((other, similarity))
    for node, words in sets.items():
        expected = {
            (other, len(words & other_words) / len(words | other_words))
            for other, other_words in sets.items()
            if other != node
            and words
            and len(words & other_words) >= threshold * len(words | other_words)
        }
        assert set(matches[node]) <= expected
        assert (
            len(matches[node]) == len(set(matches[node])) == min(limit, len(expected))
        )


def test_lookalike_authors_are_valid_and_complete(spark, data_dir):
    sets = {
        (row["username"], row["source"]): set(row["top_keywords"] or []) - {None}
        for row in read_table_rows(data_dir, "stored_profiles")
    }
    actual = [
        (row[:2], row[2:4], row[4])
        for row in lookalike_authors(spark, data_dir).collect()
    ]
    assert_matches_valid_and_complete(actual, sets, Fraction(3, 10), 5)


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(1, 2)])
def test_splitting_buckets_over_bucket_limit_preserves_matches(spark, threshold):
    rng = random.Random(8)
    words = [f"w{n}" for n in range(150)]
    frequencies = [1 / (n + 3) for n in range(150)]
    samples = [rng.choices(words, frequencies, k=rng.randrange(14)) for _ in range(400)]
    duplicates = [words[140:150]] * 200
    near_misses = [["w0", "w1", *(f"own{n}-{k}" for k in range(4))] for n in range(40)]
    sets = dict(enumerate(map(set, samples + duplicates + near_misses)))
    df = make_df(
        spark, "node long, words array<string>", [(n, list(s)) for n, s in sets.items()]
    )
    actual = find_similar_sets(df, threshold, limit=3, bucket_limit=4).collect()
    assert_matches_valid_and_complete(actual, sets, threshold, 3)


def test_splitting_buckets_over_task_limit_preserves_matches(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(80)]
    frequencies = [1 / (n + 3) for n in range(80)]
    samples = [rng.choices(words, frequencies, k=rng.randrange(9)) for _ in range(400)]
    sets = dict(enumerate(map(set, samples + [words[70:]] * 100)))
    df = make_df(
        spark, "node long, words array<string>", [(n, list(s)) for n, s in sets.items()]
    )
    actual = find_similar_sets(
        df, Fraction(3, 10), limit=3, bucket_limit=4, task_limit=20
    ).collect()
    assert_matches_valid_and_complete(actual, sets, Fraction(3, 10), 3)


def test_oversized_buckets_do_not_increase_shuffle_volume(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(100)]
    sets = [(node, rng.sample(words, 10)) for node in range(5000)]
    df = make_df(spark, "node long, words array<string>", sets)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: find_similar_sets(df, Fraction(3, 10), 5).collect()
        )
    assert shuffle_bytes < 2000 * len(sets)
