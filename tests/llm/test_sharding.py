"""Tests for weighted hash tree sharding: balance, key movement, slots and output files."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from crowdlens.llm.queries import shard_assignments
from crowdlens.llm.sharding import (
    Shard,
    build_uniform_layout,
    assign_shard,
    with_shards,
    write_shards,
)
from crowdlens.session import overridden
from tests.llm.odd_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.support import column

NUM_KEYS = 40_000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_shard_assignments(spark, layout: list[Shard]) -> list[int]:
    return column(spark.range(NUM_KEYS), assign_shard("id", layout))


def reweight_layout(layout: list[Shard], weights: dict[int, float]) -> list[Shard]:
    return [
        shard._replace(weight=weights.get(shard.number, shard.weight))
        for shard in layout
    ]


def get_shard_moves(
    spark, old_layout: list[Shard], new_layout: list[Shard]
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in zip(
            get_shard_assignments(spark, old_layout),
            get_shard_assignments(spark, new_layout),
        )
        if a != b
    }


def reference_shard_number(key: str | None, shards: list[Shard]) -> int:
    seed_hash = xxh64_intdigest(bytes(4), 42)
    key_hash = seed_hash if key is None else xxh64_intdigest(key.encode(), seed_hash)
    state = xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)
    for level in range(3):
        scores = {}
        for name in {shard[level] for shard in shards}:
            uniform = (
                (xxh64_intdigest(f"{level}/{name}".encode(), state) >> 11) + 1
            ) / 2**53
            scores[name] = math.log(uniform) / sum(
                s.weight for s in shards if s[level] == name
            )
        shards = [
            shard for shard in shards if shard[level] == max(scores, key=scores.get)
        ]
    return shards[0].number


def test_shard_assignment_matches_python_reference(spark):
    layout = reweight_layout(build_uniform_layout(19), {0: 4, 9: 0.5, 18: 2})
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *map(str, range(500))]
    actual = column(
        make_documents_with_ids(spark, list(enumerate(texts))),
        assign_shard("text", layout),
    )
    assert actual == [reference_shard_number(text, layout) for text in texts]


def test_keys_are_distributed_in_proportion_to_shard_weight(spark):
    layout = reweight_layout(build_uniform_layout(11), {0: 4, 5: 0, 10: 2})
    counts = Counter(get_shard_assignments(spark, layout))
    fractions = [counts[shard.number] / NUM_KEYS for shard in layout]
    assert fractions == pytest.approx(
        [shard.weight / 14 for shard in layout], abs=0.008
    )
    assert counts[5] == 0 and get_shard_assignments(
        spark, layout[::-1]
    ) == get_shard_assignments(spark, layout)


def test_rebalancing_within_rack_moves_keys_only_in_that_rack(spark):
    layout = build_uniform_layout(16)
    moves = get_shard_moves(spark, layout, reweight_layout(layout, {4: 1.5, 5: 0.5}))
    assert moves == {(5, 4), (5, 6), (5, 7), (6, 4), (7, 4)}


def test_increasing_shard_weight_moves_keys_only_into_ancestor_subtrees(spark):
    layout = build_uniform_layout(24)
    for old_shard, new_shard in get_shard_moves(
        spark, layout, reweight_layout(layout, {0: 3})
    ):
        assert new_shard < (1 if old_shard < 4 else 4 if old_shard < 8 else 8)


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    assert get_shard_moves(
        spark, build_uniform_layout(16), build_uniform_layout(17)
    ) == {(old_shard, 16) for old_shard in range(16)}


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "b", 0, 0)], [Shard("a", "b", 0)] * 2]
)
def test_rejects_invalid_layout(layout):
    with pytest.raises(ValueError, match="layout"):
        assign_shard("id", layout)


def test_written_slots_are_contiguous_and_sorted_with_hot_and_null_keys(
    spark, tmp_path
):
    rows = [*((n, "text") for n in range(200)), *[(7, None)] * 150, *[(None, "")] * 20]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    with overridden(spark, NO_COALESCE_CONF):
        write_shards(with_shards(docs, build_uniform_layout(3)), str(tmp_path / "out"))
    written_rows = []
    for shard in range(3):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1 and [row["slot"] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert Counter(written_rows) == Counter(rows)


def test_sample_documents_populate_all_sixteen_shards(spark, sample_dir):
    slots_by_shard = defaultdict(list)
    for row in shard_assignments(spark, sample_dir).orderBy("doc_id").collect():
        slots_by_shard[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 16)
    assert sorted(slots_by_shard) == list(range(16))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
