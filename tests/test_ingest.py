"""Tests for ingesting raw API responses into post batches. All payloads are synthetic."""

import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from crowdlens.jobs import landing
from crowdlens.operators.ingest import (
    align_with_cycles,
    hn_top_stories,
    build_post_batches,
    reddit_posts,
)
from crowdlens.operators.responses import decode_responses
from crowdlens.schemas import CYCLE, FETCHED_POST, RESPONSE, TARGET
from crowdlens.session import overridden
from crowdlens.sources.dataset import Dataset
from tests.support import (
    BASE_TIME,
    time_at,
    column,
    make_df,
    add_input_file,
    get_physical_plan,
    post,
    records,
    write_tables,
)


def response(
    kind: str, key: str, body: object, status: int | None = 200, cycle_id: int = 1
):
    return {
        "cycle_id": cycle_id,
        "kind": kind,
        "request_key": key,
        "status": status,
        "payload": json.dumps(body),
        "fetched_at": BASE_TIME,
    }


def make_listing_response(subreddit: str, *children: dict):
    body = {"data": {"children": [{"data": child} for child in children]}}
    return response("reddit_listing", subreddit, body)


def decoded(spark, *responses: dict):
    return decode_responses(make_df(spark, RESPONSE, list(responses)))


def test_decode_responses_assigns_verdict_and_entry_count(spark):
    cases = [
        (response("hn_item", "7", {"id": 7}, status=429), "http_error", None),
        (response("hn_item", "7", {"id": 7}, status=None), "http_error", None),
        (response("hn_item", "7", {"id": 7, "score": "x"}), "undecodable", None),
        (response("unknown", "", {}), "undecodable", None),
        (response("hn_top", "", {"error": 1}), "undecodable", None),
        (
            make_listing_response("golang", {"score": 1}, {"score": "x"}),
            "undecodable",
            None,
        ),
        (response("hn_item", "7", None), "no_id", None),
        (response("hn_item", "7", {}), "no_id", None),
        (response("hn_item", "0", {"id": 0}), "ok", 1),
        (response("hn_top", "", None), "ok", 0),
        (response("hn_top", "", [1, None]), "ok", 2),
        (response("reddit_listing", "golang", {}), "ok", 0),
    ]
    actual = (
        decoded(spark, *(case[0] for case in cases))
        .select("verdict", "entries")
        .collect()
    )
    assert [tuple(row) for row in actual] == [case[1:] for case in cases]


def test_missing_top_story_is_not_replaced_by_lower_ranked_story(spark):
    responses = decoded(
        spark,
        response("hn_top", "", [5, 6, 5, 7]),
        response("hn_item", "5", {"id": 5}),
        response("hn_item", "6", {"id": 6}, cycle_id=2),
        response("hn_item", "7", {"id": 7}),
    )
    stories = records(hn_top_stories(responses, limit=3).orderBy("story_rank"))
    assert [(story["story_rank"], story["id"]) for story in stories] == [
        (1, "hn_5"),
        (3, "hn_5"),
    ]
    assert (stories[0]["author"], stories[0]["score"]) == ("", 0)
    assert stories[0]["created_at"] == datetime(1970, 1, 1, tzinfo=UTC)


def test_reddit_timestamp_is_truncated_to_seconds(spark):
    posts = reddit_posts(
        decoded(spark, make_listing_response("golang", {"created_utc": 1700000000.9}))
    )
    assert column(posts, "created_at") == [
        datetime(2023, 11, 14, 22, 13, 20, tzinfo=UTC)
    ]


def test_batch_orders_hn_then_reddit_then_additional_sources(spark):
    responses = decoded(
        spark,
        make_listing_response("second", {"id": "c"}),
        make_listing_response("first", {"id": "a"}, {"id": "b"}, {"id": "a"}),
        make_listing_response("FIRST", {"id": "unwanted"}),
        response("hn_item", "5", {"id": 5}),
        response("hn_top", "", [4, 5]),
    )
    targets = make_df(spark, TARGET, [("second", 20), ("first", 10)])
    forum_df = make_df(
        spark, FETCHED_POST, [post("forum_2", seq=9), post("forum_1", seq=-4)]
    )
    batch = records(
        build_post_batches(responses, targets, further_sources=[forum_df]).orderBy(
            "seq"
        )
    )
    assert [row["seq"] for row in batch] == list(range(1, 8))
    assert [row["id"] for row in batch] == (
        "hn_5 reddit_a reddit_b reddit_a reddit_c forum_1 forum_2".split()
    )
    assert batch[-1]["title"] == ""


def test_external_crawler_posts_align_with_latest_finished_cycle(spark):
    start_hours = {7: 1, 3: 2, 4: 2, 9: 3}
    cycles = [
        (cycle_id, time_at(hours=hour), None if cycle_id == 9 else BASE_TIME)
        for cycle_id, hour in start_hours.items()
    ]
    fetched = [
        post("early", cycle_id=1, fetched_at=time_at()),
        post("on time", cycle_id=3, fetched_at=time_at(hours=2)),
        *[post("late", cycle_id=2, fetched_at=time_at(hours=4))] * 2,
    ]
    aligned = align_with_cycles(
        make_df(spark, FETCHED_POST, fetched), make_df(spark, CYCLE, cycles)
    )
    actual = sorted(map(tuple, aligned.select("cycle_id", "seq", "id").collect()))
    assert actual == [(4, [2, 1], "late"), (4, [3, 1], "on time"), (7, [1, 1], "early")]
    assert sum("Exchange" in line for line in get_plan_lines_to_body_scan(aligned)) == 1


def get_plan_lines_to_body_scan(df) -> list[str]:
    """Return the physical plan lines up to and including the only scan that reads `body`."""
    with overridden(df.sparkSession, {"spark.sql.debug.maxToStringFields": "100"}):
        lines = get_physical_plan(df).splitlines()
    [scan_index] = [
        i for i, line in enumerate(lines) if "Scan" in line and "body" in line
    ]
    return lines[: scan_index + 1]


@pytest.mark.parametrize(
    "host, ids", [(1, ["0", "1"]), (2, ["2"]), (3, ["3", "4"]), (8, [])]
)
def test_align_with_cycles_filters_to_requested_cycle(spark, host, ids):
    cycles = make_df(
        spark, CYCLE, [(hour, time_at(hours=hour), BASE_TIME) for hour in (1, 2, 3)]
    )
    fetched = [
        post(str(hour), seq=hour, fetched_at=time_at(hours=hour)) for hour in range(5)
    ]
    requested_cycles = make_df(spark, "cycle_id long", [(host,)])
    aligned = align_with_cycles(
        make_df(spark, FETCHED_POST, fetched), cycles, requested_cycles
    )
    assert sorted(column(aligned, "id")) == ids


def test_rejected_responses_go_to_separate_partition_with_error_details(
    spark, tmp_path
):
    failed = response("hn_item", "6", {"id": 6}, status=503)
    responses = make_df(
        spark, RESPONSE, [response("hn_item", "5", {"id": 5}), failed, failed]
    )
    landing.split_responses(responses, str(tmp_path / "out"))
    assert pq.read_table(tmp_path / "out/outcome=accepted").num_rows == 1
    [rejected] = pq.read_table(tmp_path / "out/outcome=rejected").to_pylist()
    assert (rejected["status"], rejected["payload"], rejected["verdict"]) == (
        503,
        '{"id": 6}',
        "http_error",
    )


def test_ingest_writes_batches_and_rejected_responses_for_finished_cycles(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        api_responses=[
            make_listing_response("golang", {"id": "a"}),
            response("hn_top", "", "down"),
            make_listing_response("golang", {"id": "b"}) | {"cycle_id": 2},
        ],
        crawl_cycles=[
            {"cycle_id": 1, "started_at": BASE_TIME, "finished_at": BASE_TIME},
            {"cycle_id": 2, "started_at": BASE_TIME},
        ],
        crawl_targets=[{"subreddit": "golang", "list_position": 1}],
    )
    batches = landing.ingest(Dataset(spark, data_dir), str(tmp_path / "out"))
    assert column(batches, "id") == ["reddit_a"]
    rejected = pq.read_table(tmp_path / "out/rejected_responses.parquet")
    assert rejected["verdict"].to_pylist() == ["undecodable"]


def test_ingest_reads_partitioned_responses_and_uses_default_targets(spark, tmp_path):
    listings = [
        make_listing_response(name, {"id": name})
        for name in ("finance", "knitting", "golang")
    ]
    writer = make_df(spark, RESPONSE, listings).write.partitionBy("cycle_id")
    writer.parquet(str(tmp_path / "api_responses.parquet"))
    add_input_file(
        tmp_path,
        "crawl_cycles",
        [{"cycle_id": 1, "started_at": BASE_TIME, "finished_at": BASE_TIME}],
    )
    batches = landing.ingest(Dataset(spark, tmp_path), str(tmp_path / "out"))
    assert column(batches.orderBy("seq"), "id") == ["reddit_golang", "reddit_finance"]
