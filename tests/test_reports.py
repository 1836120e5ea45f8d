"""Tests for the monitoring reports, using small inputs with hand-computed results."""

import json

import pytest
from crowdlens.analytics.authors import posting_rhythm, signal_stability
from crowdlens.analytics.crawl import front_page_churn, subreddit_fetch_report
from crowdlens.analytics.fetches import refetch_yield
from crowdlens.analytics.topics import dictionary_coverage
from crowdlens.schemas import CYCLE, FETCHED_POST, POST, PROFILE, RESPONSE, TOPIC_FILE
from tests.support import time_at, make_df, post


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_front_page_churn(spark):
    ids_by_cycle = {1: [10, 11, 12], 4: [12, 10, 13, 14]}
    ranks = [
        (n, item, rank)
        for n, ids in ids_by_cycle.items()
        for rank, item in enumerate(ids, 1)
    ]
    top_ids = make_df(spark, "cycle_id long, item_id long, story_rank int", ranks)
    assert collect_sorted_tuples(front_page_churn(top_ids)) == [(4, 1, 4, 2, 1, 1.5)]


def test_refetch_yield(spark):
    scores = {1: 10, 2: 10, 5: 16, 30: 15}
    fetches = [
        post("a", seq=h, score=score, fetched_at=time_at(hours=h))
        for h, score in scores.items()
    ]
    assert collect_sorted_tuples(
        refetch_yield(make_df(spark, FETCHED_POST, fetches * 2))
    ) == [
        ("reddit", 0, 2, 1, 3.0, 0.5),
        ("reddit", 24, 1, 1, -1.0, 1.0),
    ]


def test_dictionary_coverage(spark):
    topics = {
        "t": ["Rust", "rust", "ai", "the", "two words", "zig"],
        "recency": ["zig"],
    }
    files = make_df(spark, TOPIC_FILE, [("f", json.dumps(topics))])
    keyword_lists = (["RUST", "rust"], ["rust"], None)
    profiles = make_df(
        spark, PROFILE, [{"top_keywords": keywords} for keywords in keyword_lists]
    )
    assert collect_sorted_tuples(
        dictionary_coverage(files, profiles).drop("file_name")
    ) == [
        ("recency", "zig", 1, 0, "topic_overridden"),
        ("t", "ai", 1, 0, "too_short"),
        ("t", "rust", 2, 2, "repeated"),
        ("t", "the", 1, 0, "stop_word"),
        ("t", "two words", 1, 0, "not_one_token"),
        ("t", "zig", 1, 0, None),
    ]


def test_signal_stability(spark):
    ddl = "username string, source string, cycle_id long, signals map<string, double>"
    versions = [("ann", "s", n, {"flat": 0.5, "swing": n % 2}) for n in range(3)]
    assert collect_sorted_tuples(signal_stability(make_df(spark, ddl, versions))) == [
        ("s", "flat", 2, 0, None),
        ("s", "swing", 2, 1, pytest.approx(-1)),
    ]


def test_posting_rhythm(spark):
    hours = {"bot": [0, 2, 4, 6, 8], "human": [0, 1, 4, 5, 8], "rare": [0, 1]}
    posts = [
        post(f"{a}{h}", author=a, created_at=time_at(hours=h))
        for a in hours
        for h in hours[a]
    ]
    assert collect_sorted_tuples(posting_rhythm(make_df(spark, POST, posts))) == [
        ("bot", "reddit", 5, 2, 2, -1),
        ("human", "reddit", 5, 2, 3, pytest.approx(-1 / 3)),
    ]


def test_fetch_report_scales_to_many_targets(spark):
    targets = spark.range(250_000).selectExpr("string(id) AS subreddit")
    cycles = make_df(spark, CYCLE, [{"cycle_id": 1}, {"cycle_id": 2}])
    report = subreddit_fetch_report(make_df(spark, RESPONSE, []), cycles, targets)
    assert collect_sorted_tuples(report.groupBy("outcome").count()) == [
        ("missing", 500_000)
    ]
