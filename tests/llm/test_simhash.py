"""Tests comparing SimHash fingerprints, BK-trees and near-duplicate clusters with brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from crowdlens.llm.bk_tree import BKTree, hamming_distance
from crowdlens.llm.queries import near_duplicates
from crowdlens.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_classes,
    simhash,
)
from tests.llm.odd_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import column, make_df, read_table_rows


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def clustered_fingerprints() -> np.ndarray:
    """Generate a dense cluster, a long chain of near-duplicates and unrelated fingerprints."""
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(60):
        chain.append(flip_bits(chain[-1], 2))
    cluster = [flip_bits(centre, rng.randint(1, 5)) for _ in range(600)]
    values = {0, 2**63, *chain, *cluster, *(rng.getrandbits(64) for _ in range(200))}
    return np.array(sorted(values), np.uint64).view(np.int64)


def reference_component_labels(values: np.ndarray, radius: int) -> np.ndarray:
    adjacency = hamming_distance(values[:, None], values) <= radius
    labels = np.arange(len(values))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = next_labels
    return labels


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a a a a b", prose(1), LONG_TEXT]
    actual = column(make_documents(spark, texts), simhash("text"))
    assert [value % 2**64 for value in actual] == list(map(plain_simhash, texts))


@pytest.mark.parametrize("radius", [0, 2, 7])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = clustered_fingerprints()
    indexed, probes = values[::2], values[::3]
    levels = BKTree.build(np.tile(indexed, 2)).search(probes, radius)
    actual = sorted(pair for level in levels for pair in zip(*level))
    rows, columns = np.nonzero(hamming_distance(probes[:, None], indexed) <= radius)
    assert actual == sorted(zip(probes[rows], indexed[columns]))


@pytest.mark.parametrize(("radius", "shard_size"), [(2, 10_000), (2, 40), (3, 200)])
def test_components_are_exact_for_any_shard_size(spark, radius, shard_size):
    values = clustered_fingerprints()
    df = make_df(
        spark, "fingerprint long", [(value,) for value in [*values.tolist() * 2, None]]
    )
    components = dict(fingerprint_components(df, radius, shard_size).collect())
    labels = [components.get(value, value) for value in values.tolist()]
    assert [labels.index(label) for label in labels] == reference_component_labels(
        values, radius
    ).tolist()


def test_sample_documents_are_labelled_with_min_doc_id_in_component(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    values = np.array([plain_simhash(row["text"]) for row in docs], np.uint64)
    labels = reference_component_labels(values.view(np.int64), 2)
    assert sorted(map(tuple, near_duplicates(spark, sample_dir).collect())) == [
        (row["doc_id"], f"{value:016x}", docs[label]["doc_id"])
        for row, value, label in zip(docs, values, labels)
    ]


def test_deduplication_keeps_one_row_per_cluster_with_duplicate_and_null_keys(spark):
    long_text = prose(1, 20_000)
    expected = [
        (1, long_text),
        (1, "same key, other text"),
        (4, None),
        (7, "twice"),
        (None, "alone"),
    ]
    duplicates = [
        (2, f"{long_text} more"),
        (None, long_text),
        (5, " "),
        (7, "twice"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, duplicates + expected)
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted((row[:2] for row in result.collect()), key=str) == sorted(
        expected, key=str
    )
    assert near_duplicate_classes(docs).count() == len(duplicates + expected)
