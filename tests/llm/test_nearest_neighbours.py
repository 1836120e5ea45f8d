"""Tests comparing the neighbour graph and graph search with brute force on synthetic vectors."""

import math

import numpy as np
import pytest

from crowdlens.llm.graph_search import find_nearest_neighbours
from crowdlens.llm.neighbour_graph import BLOCK_BITS, build_neighbour_graph
from crowdlens.llm.queries import nearest_embeddings
from tests.llm.odd_corpus import with_conflicting_columns, write_corpus
from tests.support import make_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
    return ranked[ranked != query_id][:k].tolist()


def test_recall_across_blocks_with_varying_norms_and_duplicates(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(7_500, 32)) * rng.uniform(0.5, 1.5, (7_500, 1))
    vectors[::3] = 1.5
    vectors = vectors.astype(np.float32).astype(float)
    assert len(np.unique(vectors, axis=0)) > 2 * 2**BLOCK_BITS
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    result = nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
    assert result.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    hits_by_query = result.orderBy("query_id", "rank").toPandas().groupby("query_id")
    recalls = []
    assert list(hits_by_query.groups) == list(range(0, 7_500, 20))
    for query_id, hits in hits_by_query:
        assert list(hits["rank"]) == list(range(1, 21)) and query_id not in set(
            hits.vec_id
        )
        assert list(hits.score) == pytest.approx(
            vectors[hits.vec_id] @ vectors[query_id], rel=1e-12
        )
        assert sorted(zip(-hits.score, hits.vec_id)) == list(
            zip(-hits.score, hits.vec_id)
        )
        recalls.append(
            len(set(hits.vec_id) & set(exact_neighbours(vectors, query_id, 20))) / 20
        )
    assert np.mean(recalls) > 0.97


def test_nn_descent_approximates_exact_graph_and_serves_unseen_queries(spark):
    vectors = np.random.default_rng(1).normal(size=(1_540, 8)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_df(spark, EMBEDDING_SCHEMA, list(enumerate(vectors)))
    graph = build_neighbour_graph(df.where("vec_id < 1500"), degree=10, tolerance=0.02)
    ids = dict(graph.members.collect())
    adjacency = {
        ids[node]: set(map(ids.get, neighbours))
        for node, neighbours in graph.links.collect()
    }
    assert len(adjacency) == 1_500 and max(map(len, adjacency.values())) <= 20
    recalls = [
        len(adjacency[n] & set(exact_neighbours(vectors[:1_500], n, 10))) / 10
        for n in adjacency
    ]
    assert np.mean(recalls) > 0.95

    actual = find_nearest_neighbours(
        graph, df.where("vec_id >= 1500"), k=1, width=24
    ).collect()
    expected_ids = np.argmax(vectors[1_500:] @ vectors[:1_500].T, axis=1)
    assert [row.vec_id for row in sorted(actual)] == expected_ids.tolist()


def test_small_input_with_invalid_rows_returns_all_valid_candidates(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [0, 2]),
        (2, [0, 2]),
        (3, [0, 1]),
        (3, [1, 5]),
        (4, [1]),
        (5, [-1]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, -math.inf]]
    df = make_df(
        spark,
        EMBEDDING_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])],
    )
    df = with_conflicting_columns(df).selectExpr("*", "1 AS node", "1 AS vector")
    actual = sorted(find_nearest_neighbours(build_neighbour_graph(df), df).collect())
    assert [row.query_id for row in actual] == [
        n for n in range(1, 6) for _ in range(4)
    ]
    assert actual[:4] == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, 0.0),
        (1, 4, 5, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [{"vec_id": 0, "embedding": [1.0]}]])
def test_returns_no_rows_without_candidates(spark, tmp_path, rows):
    assert (
        nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows)).collect()
        == []
    )
