"""Test the relational database sink using Derby embedded in the Spark session's JVM."""

from contextlib import closing

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import struct

from crowdlens.jobs.batches import deliver_tables
from crowdlens.schemas import POST, PROFILE
from crowdlens.sinks.database import (
    POST_TABLE_SPEC,
    PostgresDialect,
    embedded_database,
)
from tests.support import column, make_df, post, records


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        db.create_tables()
        yield db


def test_upsert_matches_keys_exactly_and_does_not_truncate_text(spark, database):
    post_ids = ["A", "a", "a ", "a  "]
    body = "é" * 100_000
    for post_id in post_ids:
        database.upsert(
            POST_TABLE_SPEC, make_df(spark, POST, [post(post_id, body=body)])
        )
    stored = records(database.read(POST_TABLE_SPEC))
    assert sorted(row["id"] for row in stored) == post_ids
    assert all(row["body"] == body for row in stored)


def test_upsert_deduplicates_staged_rows(spark, database):
    database.upsert(POST_TABLE_SPEC, make_df(spark, POST, [post("a"), post("b")] * 2))
    assert sorted(column(database.read(POST_TABLE_SPEC), "id")) == ["a", "b"]


def test_staging_succeeds_during_concurrent_catalog_read(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_with_concurrent_reader(*args):
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(database.url)
        ) as connection:
            connection.setAutoCommit(False)
            connection.createStatement().executeQuery(
                "SELECT * FROM sys.syssequences WITH RR"
            ).next()
            try:
                original_jdbc(*args)
            finally:
                connection.rollback()

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_concurrent_reader)
    posts = [post(post_id, body=post_id * 100_000) for post_id in "ab"]
    database.upsert(POST_TABLE_SPEC, make_df(spark, POST, posts * 2))
    stored = sorted(
        (row["id"], row["body"]) for row in records(database.read(POST_TABLE_SPEC))
    )
    assert stored == [(row["id"], row["body"]) for row in posts]


def test_upsert_rolls_back_on_constraint_violation(spark, database):
    database.upsert(POST_TABLE_SPEC, make_df(spark, POST, [post("a", score=1)]))
    database.execute("CREATE UNIQUE INDEX one_per_score ON raw_posts (score)")
    batch = [
        post("a", score=2),
        post("b", score=3),
        post("c", score=4),
        post("d", score=4),
    ]
    with pytest.raises(Exception, match="ONE_PER_SCORE"):
        database.upsert(POST_TABLE_SPEC, make_df(spark, POST, batch))
    assert [
        (row["id"], row["score"]) for row in records(database.read(POST_TABLE_SPEC))
    ] == [("a", 1)]


def test_postgres_dialect_sanitizes_invalid_values(spark):
    profiles = [
        {"username": "a\0b", "signals": '{"a": '},
        {"username": "c", "signals": '{"a": 1}'},
    ]
    encoded = struct(
        *(PostgresDialect().encode(PROFILE[name]).alias(name) for name in profiles[0])
    )
    assert column(make_df(spark, PROFILE, profiles), encoded) == [
        {"username": "a�b", "signals": None},
        profiles[1],
    ]
