"""Test phrase and proximity search on the positional index against a brute-force scan."""

import random
import re
from collections import Counter
from functools import partial

import duckdb
import pyarrow as pa
import pytest

from crowdlens.llm.decontamination import measure_contamination, drop_contaminated
from crowdlens.llm.phrase_index import build_index, find_passages
from crowdlens.llm.phrase_routing import split_into_excerpts, select_index_ngrams
from crowdlens.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.llm.odd_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, make_df, records

ITEM_SCHEMA = "item_id long, text string"


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_scan(
    text: str | None, items: list[tuple], window: int, slop: int
) -> tuple:
    tokens = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        phrase = words(item_text)
        for offset in range(max(len(phrase) - window + 1, bool(phrase))):
            ngram = phrase[offset : offset + window]
            for start in (pos for pos, word in enumerate(tokens) if word == ngram[0]):
                expected = enumerate(ngram, start)
                if all(
                    word in tokens[max(pos - slop, 0) : pos + slop + 1]
                    for pos, word in expected
                ):
                    matched_positions.update(
                        range(start, min(start + len(ngram), len(tokens)))
                    )
                    matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(tokens),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.fixture
def joined(monkeypatch):
    """Force the join path used for large benchmarks and fail on any collect via toArrow."""
    find_without_broadcast = partial(find_passages, broadcast_bytes=0)
    monkeypatch.setattr(
        "crowdlens.llm.decontamination.find_passages", find_without_broadcast
    )
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.toArrow", None)


@pytest.mark.parametrize(("window", "slop"), [(1, 0), (4, 0), (10, 0), (6, 1)])
def test_contamination_matches_reference_scan(spark, monkeypatch, window, slop):
    monkeypatch.setattr("crowdlens.llm.phrase_index._SEGMENT_BYTES", 500)
    monkeypatch.setattr("crowdlens.llm.phrase_index._WINDOWS_PER_BLOCK", 50)
    monkeypatch.setattr("crowdlens.llm.phrase_index._CANDIDATES_PER_BLOCK", 100)
    rng = random.Random(window)
    random_texts = [
        " ".join(rng.choices("abcD", k=rng.randrange(40))) for _ in range(80)
    ]
    edge_case_items = [
        (3, random_texts[3]),
        (3, "two_words"),
        (None, "X"),
        (20, None),
        (21, "!"),
    ]
    items = [*enumerate(random_texts[:12]), *edge_case_items]
    texts = [*random_texts, *EDGE_CASE_TEXTS]
    benchmark_df = make_df(spark, ITEM_SCHEMA, items)
    result_df = measure_contamination(
        make_documents(spark, texts), benchmark_df, window=window, slop=slop
    )
    expected = [
        (doc_id, *reference_contamination_scan(text, items, window, slop))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("window", [10, 3])
def test_join_path_matches_reference_scan(spark, monkeypatch, joined, window):
    monkeypatch.setattr("crowdlens.llm.phrase_index._SEGMENT_BYTES", 100)
    monkeypatch.setattr("crowdlens.llm.phrase_routing._EXCERPTS_PER_BUNDLE", 3)
    rng = random.Random(window)
    vocabulary = [f"É{rank}" for rank in range(300)]
    weights = [1 / (rank + 1) for rank in range(300)]
    corpus = [rng.choices(vocabulary, weights, k=rng.randrange(60)) for _ in range(200)]
    spliced = [
        " ".join([*corpus[i][5:35], "new", *corpus[i + 1], *corpus[i][:12]])
        for i in range(150)
    ]
    edge_case_items = [
        (3, spliced[3]),
        (3, "two_words"),
        (None, "É0"),
        (20, None),
        (21, "!"),
    ]
    items = [*enumerate(spliced), *edge_case_items]
    texts = [*map(" ".join, corpus), *EDGE_CASE_TEXTS]
    docs_df = make_documents(spark, texts).coalesce(1)
    result_df = measure_contamination(
        docs_df, make_df(spark, ITEM_SCHEMA, items), window=window
    )
    expected = [
        (doc_id, *reference_contamination_scan(text, items, window, 0))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("window", [1, 3, 10])
def test_excerpt_shares_an_indexed_ngram_at_any_offset(spark, window):
    tokens = [f"w{i}" for i in range(30)]
    spans = [
        (start, end)
        for start in range(30)
        for end in range(start + 1, min(start + 11, 31))
    ]
    rows = [
        (i, i, " ".join(tokens[start:end]).encode())
        for i, (start, end) in enumerate(spans)
    ]
    items_df = make_df(spark, "item long, item_id long, text binary", rows)
    excerpts = split_into_excerpts(items_df, window, b" ").collect()
    assert len(excerpts) == len(spans)
    encoded, encoded_reversed = (
        pa.array(seq).dictionary_encode() for seq in (tokens, tokens[::-1])
    )
    for excerpt in excerpts:
        ngrams = set(excerpt.runs)
        widths = [excerpt.width]
        assert ngrams.intersection(select_index_ngrams(encoded, widths))
        assert widths == [1] or ngrams.isdisjoint(
            select_index_ngrams(encoded_reversed, widths)
        )


def test_join_path_finds_no_matches_when_both_sides_have_no_tokens(spark, joined):
    result_df = measure_contamination(
        make_documents(spark, [None, "?"]),
        make_df(spark, ITEM_SCHEMA, [(1, None), (2, "!")]),
    )
    assert [row.contaminated for row in result_df.collect()] == [False, False]


@pytest.mark.parametrize("limit", ["block_bytes", "broadcast_bytes"])
def test_saved_index_returns_same_spans_on_block_and_join_paths(spark, tmp_path, limit):
    texts = [
        "so one two",
        "three four",
        "x one, two THREE four y one two three",
        LONG_TEXT,
    ]
    build_index(make_documents(spark, texts).coalesce(1)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    benchmark_df = make_df(
        spark, ITEM_SCHEMA, [(1, "One two three four"), (2, "the very end")]
    )
    spans_df = find_passages(index_df, benchmark_df, window=3, **{limit: 20})
    actual = sorted(
        map(tuple, spans_df.select("key", "item_id", "start", "end").collect())
    )
    assert actual == [(2, 1, 1, 5), (2, 1, 6, 9), (3, 2, 400_000, 400_003)]


def test_windows_do_not_cross_item_boundaries(spark):
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, "a b c"), (2, ""), (3, "d e f")])
    docs_df = make_documents(spark, ["b c d e", "e f a b", "c a b c d"]).coalesce(1)
    assert column(
        measure_contamination(docs_df, benchmark_df, window=3).orderBy("doc_id"),
        "n_hit",
    ) == [0, 0, 3]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    clean_rows = [(1, "harmless"), (1, "harmless"), (None, "also fine"), (2, None)]
    rows = [*clean_rows, (1, "the secret answer"), (None, "A secret answer!")]
    docs_df = with_conflicting_columns(make_documents_with_ids(spark, rows))
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, "secret answer")])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(clean_rows)
    assert sorted(column(measure_contamination(docs_df, benchmark_df), "n_hit")) == [
        0,
        0,
        0,
        0,
        2,
        2,
    ]
    assert drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, [])).count() == len(
        rows
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).to_arrow_table().to_pylist()
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(records(benchmark_overlap(spark, sample_dir)), expected)
