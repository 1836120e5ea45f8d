"""Tests comparing trie-based spelling variant detection with an all-pairs reference."""

import random

import pytest

from crowdlens.llm import spelling_variants
from crowdlens.llm.rows import write_step
from crowdlens.llm.spelling_variants import (
    group_variants,
    find_one_edit_pairs,
    count_words,
    explode_words,
)
from tests.llm.odd_corpus import make_documents, with_conflicting_columns
from tests.llm.spellings import expected_variant_rows
from tests.support import make_df

WORD_COUNT_SCHEMA = "word string, n long"


def test_variant_groups_match_brute_force(spark):
    rng = random.Random(0)
    words = ("".join(rng.choices("aabé🚀", k=rng.randint(1, 9))) for _ in range(2_500))
    counts = {
        word: rng.choice([1, 2, 10, 10, 20, 100, 1_000, 10**4, 10**5]) for word in words
    }
    expected = expected_variant_rows(counts)
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 20
    assert (
        sorted(
            group_variants(
                make_df(spark, WORD_COUNT_SCHEMA, list(counts.items()))
            ).collect()
        )
        == expected
    )


def test_resolves_long_chain_to_root_and_handles_edge_case_rows(spark):
    chain = [("spelling" + "s" * step, 10**step) for step in range(12)]
    edge_cases = [
        (None, 5),
        ("", 5),
        ("spellinx", None),
        ("spellinx", 0),
        ("x", 1),
        ("x", 2),
    ]
    df = with_conflicting_columns(
        make_df(spark, WORD_COUNT_SCHEMA, chain + edge_cases)
    ).selectExpr("*", "1 AS form")
    assert sorted(group_variants(df).collect()) == expected_variant_rows(
        dict(chain) | {"x": 3}
    )


def test_trie_level_count_depends_on_branching_not_word_length(spark, monkeypatch):
    levels = []
    monkeypatch.setattr(
        spelling_variants, "write_step", lambda df: levels.append(df) or write_step(df)
    )
    long_word = "ab" * 50_000
    words = [
        long_word,
        long_word[:-7] + long_word[-6:],
        f"{long_word[:9]}x{long_word[10:]}",
        f"x{long_word[1:-1]}x",
    ]
    pairs = find_one_edit_pairs(
        make_df(spark, "word string", [(word,) for word in words * 2])
    ).collect()
    index_pairs = sorted(
        (words.index(word), words.index(neighbour)) for word, neighbour in pairs
    )
    assert index_pairs == [(0, 1), (0, 2), (1, 0), (2, 0)] and len(levels) <= 3


def test_tokenization_extracts_maximal_runs_and_lowercases_only_ascii(spark):
    texts = [
        None,
        "",
        "Straße-STRAßE ÉCOLE1école",
        "École wow",
        "wow 中文中文中文 中文中文中文",
    ]
    counts_df = count_words(explode_words(make_documents(spark, texts)), min_length=5)
    assert dict(counts_df.collect()) == {"straße": 2, "École": 2}


def test_empty_input_returns_no_groups_and_invalid_ratio_raises(spark):
    assert group_variants(make_df(spark, WORD_COUNT_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="above 1"):
        group_variants(make_df(spark, WORD_COUNT_SCHEMA, []), ratio=1)
