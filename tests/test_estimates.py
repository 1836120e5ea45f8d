"""Test that sketch-based estimates stay within their error bounds of the exact values."""

from collections import defaultdict

import pytest

from crowdlens.plans.authors import rolling_active_authors
from crowdlens.plans.communities import engagement_quantiles
from crowdlens.plans.tags import approx_tag_reach
from tests.support import (
    time_at,
    filter_authored_rows,
    compute_engagement,
    post,
    records,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset whose author and score cardinality is too high for any sketch to be exact."""
    posts = [
        post(
            str(i),
            seq=i,
            author=f"user{i % 50_000}",
            score=i * 7919 % 30_011 - 100,
            tags=["all", f"mod{i % 7}", f"div{i // 500}"],
            fetched_at=time_at(days=i % 37),
        )
        for i in range(70_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), stored_posts=posts, fetched_posts=posts
    )


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def is_within_tolerance(
    estimate: int, exact: int, rel_tol: float, abs_tol: int
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_tag_reach(spark, data_dir):
    authors_by_tag = defaultdict(list)
    for row in filter_authored_rows(read_table_rows(data_dir, "stored_posts")):
        for tag in set(row["tags"] or []) - {None}:
            authors_by_tag[tag].append((row["source"], row["author"]))
    rows = records(approx_tag_reach(spark, data_dir))
    expected = sorted((tag, len(authors)) for tag, authors in authors_by_tag.items())
    assert sorted((row["tag"], row["posts"]) for row in rows) == expected
    for row in rows:
        assert row["approx_authors"] >= 1
        assert is_within_tolerance(
            row["approx_authors"], len(set(authors_by_tag[row["tag"]])), 0.05, 2
        )


def test_rolling_active_authors(spark, data_dir):
    daily_authors = defaultdict(set)
    for row in filter_authored_rows(read_table_rows(data_dir, "fetched_posts")):
        daily_authors[row["source"], row["fetched_at"].date()].add(row["author"])
    rows = records(rolling_active_authors(spark, data_dir))
    assert sorted((row["source"], row["crawl_day"]) for row in rows) == sorted(
        daily_authors
    )
    for row in rows:
        for window_days in (1, 7, 28):
            author_sets = (
                authors
                for (source, day), authors in daily_authors.items()
                if source == row["source"]
                and 0 <= (row["crawl_day"] - day).days < window_days
            )
            assert is_within_tolerance(
                row[f"authors_{window_days}d"], len(set().union(*author_sets)), 0.05, 2
            )


def test_engagement_quantiles(spark, data_dir):
    engagement_by_source = defaultdict(list)
    for row in read_table_rows(data_dir, "stored_posts"):
        engagement_by_source[row["source"]].append(compute_engagement(row))
    rows = records(engagement_quantiles(spark, data_dir))
    expected = sorted(
        (source, level) for source in engagement_by_source for level in (50, 75, 90, 99)
    )
    assert sorted((row["source"], row["level"]) for row in rows) == expected
    for row in rows:
        sorted_values = sorted(engagement_by_source[row["source"]])
        ranks = [
            rank
            for rank, value in enumerate(sorted_values, 1)
            if value == row["engagement"]
        ]
        target_rank = row["level"] * len(sorted_values) / 100
        assert row["posts"] == len(sorted_values)
        assert (
            min(abs(rank - target_rank) for rank in ranks)
            <= 0.001 * len(sorted_values) + 1
        )
