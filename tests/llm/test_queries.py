"""Tests for corpus query schemas and results on edge-case and empty tables."""

import zlib

import pytest
from pyspark.sql.types import StructType

from crowdlens.llm import queries
from tests.llm.odd_corpus import EDGE_CASE_TEXTS, write_corpus

QUERY_SCHEMAS = {
    queries.token_length_histogram: """n_tokens long, documents long, documents_from long,
        tokens_from long, quantile double, truncated_tokens long, total_documents long,
        total_tokens long""",
    queries.quality_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.sampled_pieces: "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean",
    queries.language_model_scores: """doc_id long, held_out boolean, n_tokens long, n_known long,
        train_tokens long, base_score double, score double""",
    queries.near_duplicates: "doc_id long, fingerprint string, component_id long",
    queries.shard_assignments: """doc_id long, size long, text_crc32 long, law string, shard int,
        slot long, grown_shard int""",
    queries.document_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.page_texts: "page_id long, url string, text string, n_chars long",
    queries.benchmark_overlap: """doc_id long, n_words long, n_hit long, n_items long,
        items_sha256 string, contaminated boolean""",
}
FOLDS = {
    queries.quality_scores: (1, 3),
    queries.language_model_scores: (2, 7),
    queries.document_languages: (2, 4),
}
parametrize_queries = pytest.mark.parametrize(
    "query", QUERY_SCHEMAS, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            {"doc_id": n, "text": t, "lang": [None, "en"][n % 2]} for n, t in rows
        ],
        labels=[{"doc_id": n, "quality": [0, 1, None][n % 3]} for n, _ in rows],
        benchmark=[{"item_id": n or None, "text": text} for n, text in rows],
        pages=[{"page_id": n, "url": "", "html": text} for n, text in rows],
    )


@parametrize_queries
def test_edge_case_tables_return_complete_results_without_nulls(spark, odd_dir, query):
    result = query(spark, odd_dir)
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(QUERY_SCHEMAS[query]).simpleString()
    )
    rows = result.collect()
    assert sum(row.asDict().get("documents", 1) for row in rows) == len(EDGE_CASE_TEXTS)
    assert not any(value is None for row in rows for value in row)
    if query in FOLDS:
        fold, num_folds = FOLDS[query]
        assert all(
            r.held_out == (zlib.crc32(b"%d" % r.doc_id) % num_folds == fold)
            for r in rows
        )
    if query is queries.shard_assignments:
        texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
        assert [row[1:3] for row in sorted(rows)] == [
            (len(t) + 1, zlib.crc32(t)) for t in texts
        ]


@parametrize_queries
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
