"""Test I-Match fingerprints against a pure-Python reference implementation."""

import math
import re
from collections import Counter

import pytest
import xxhash

from crowdlens.llm.fingerprints import (
    compute_fingerprints,
    build_idf_lexicon,
    fingerprint_similarity,
)
from tests.llm.odd_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import column, make_df, get_physical_plan

BAND = (math.log(2.1), math.log(30))
MOSTLY_COMMON_TERM_TEXTS = ["the ing er", "the ing ouwhan", "the ouwhan anwhou"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *MOSTLY_COMMON_TERM_TEXTS,
    *(prose(seed, 300) for seed in range(40)),
]


def term_hashes(text: str | None) -> set[int]:
    words = re.findall(r"\w+", (text or "").replace("İ", "i").lower())
    digests = (xxhash.xxh64_digest(word.encode(), 42) for word in words)
    return {int.from_bytes(digest, signed=True) for digest in digests}


def chained_hash(values: list[int], state: int = 42) -> int:
    for value in values:
        state = xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), state)
    return state


def seeded(term: int) -> int:
    return (
        chained_hash([term], xxhash.xxh64_intdigest(bytes(4), 42)) + 2**63
    ) % 2**64 - 2**63


def reference_signature(terms: list[int]) -> str:
    return f"{chained_hash(sorted(terms)) >> 16:012X}" if terms else ""


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_signatures_hash_the_sorted_terms_of_each_lexicon(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("crowdlens.llm.rows.MAX_BROADCAST_ROWS", broadcast_rows)
    docs_df = make_documents(spark, TEXTS)
    fingerprints = dict(
        compute_fingerprints(docs_df, build_idf_lexicon(docs_df, band=BAND)).collect()
    )
    distinct_texts = {text or "" for text in TEXTS}
    doc_freqs = Counter(term for text in distinct_texts for term in term_hashes(text))
    row_freqs = Counter(term for text in TEXTS for term in term_hashes(text))
    wide_lexicon = {
        term
        for term, freq in doc_freqs.items()
        if math.log(min(len(distinct_texts) / freq, len(TEXTS) / row_freqs[term]))
        <= BAND[1]
    }
    narrow_lexicon = {
        term
        for term in wide_lexicon
        if BAND[0] <= math.log(len(distinct_texts) / doc_freqs[term])
    }

    def compute_signatures(text: str | None, lexicon: set[int]) -> str:
        terms = list(map(seeded, term_hashes(text) & lexicon))
        text_hash = xxhash.xxh64_intdigest((text or "").encode(), 42)
        subset_signatures = [
            reference_signature(
                [
                    term
                    for term in terms
                    if (term >> 10 * chain) % (2 << bit) == 1 << bit
                ]
            )
            for chain in range(6)
            for bit in range(10)
        ]
        return ":".join(
            [
                reference_signature(terms) or f"{text_hash >> 16:012X}",
                *subset_signatures,
            ]
        )

    assert 100 < len(narrow_lexicon) < len(wide_lexicon) < len(doc_freqs) and len(
        fingerprints
    ) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        assert (
            fingerprints[doc_id]
            == f"{compute_signatures(text, narrow_lexicon)}/{compute_signatures(text, wide_lexicon)}"
        )


def test_near_duplicates_are_more_similar_than_unrelated_texts(spark):
    originals = [prose(seed, 400) for seed in range(30)]
    edited = [text[: -len(text) // 10] for text in originals]
    lexicon_df = build_idf_lexicon(make_documents(spark, originals))
    fingerprints = dict(
        compute_fingerprints(
            make_documents(spark, originals + edited), lexicon_df
        ).collect()
    )
    triples = [
        (fingerprints[i], fingerprints[i + 30], fingerprints[(i + 1) % 30])
        for i in range(30)
    ]
    triples_df = make_df(spark, "own string, edited string, other string", triples)
    assert min(column(triples_df, fingerprint_similarity("own", "edited"))) > 0.15
    assert max(column(triples_df, fingerprint_similarity("own", "other"))) < 0.1
    assert set(column(triples_df, fingerprint_similarity("own", "own"))) == {1}


def test_similarity_ignores_signatures_missing_on_both_sides(spark):
    pairs_df = make_df(
        spark, "a string, b string", [("A:B::C:", "A:X:::"), (None, "A")]
    )
    assert column(pairs_df, fingerprint_similarity("a", "b")) == [1 / 3, None]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "very"),
        (3, LONG_TEXT),
        (3, LONG_TEXT),
        (4, LONG_TEXT[:-4]),
    ]
    docs_df = with_conflicting_columns(make_documents_with_ids(spark, rows))
    result_df = compute_fingerprints(docs_df, build_idf_lexicon(docs_df, band=(0, 9)))
    actual = result_df.collect()
    by_id = dict(actual)
    assert len(actual) == 5 and by_id[1] == by_id[2] and len(set(by_id.values())) == 4
    assert "Python" not in get_physical_plan(result_df)


def test_empty_input_returns_no_fingerprints(spark):
    docs_df = make_documents(spark, [])
    assert compute_fingerprints(docs_df, build_idf_lexicon(docs_df)).isEmpty()


@pytest.mark.parametrize("exact, near", [(30, 0), (15, 15), (0, 30), (30, 40), (0, 90)])
def test_similarity_is_preserved_in_large_duplicate_clusters(spark, exact, near):
    # Synthetic 90-row corpus with exact and near duplicates (one word replaced) of a single text.
    words = [f"word{i}" for i in range(300)]
    original = " ".join(words)
    variants = [" ".join([*words[:i], f"typo{i}", *words[i + 1 :]]) for i in range(90)]
    unrelated_texts = [prose(seed, 300) for seed in range(90 - exact - near)]
    lexicon_df = build_idf_lexicon(
        make_documents(spark, [original] * exact + variants[:near] + unrelated_texts)
    )
    query_texts = [
        original,
        variants[0],
        f"{' '.join(words[:225])} {prose(0, 75)}",
        prose(1, 300),
    ]
    fingerprints = dict(
        compute_fingerprints(make_documents(spark, query_texts), lexicon_df).collect()
    )
    pairs_df = make_df(
        spark,
        "a string, b string",
        [(fingerprints[0], fingerprints[i]) for i in (1, 2, 3)],
    )
    small_edit_score, large_edit_score, unrelated_score = column(
        pairs_df, fingerprint_similarity("a", "b")
    )
    assert small_edit_score > 0.7 and large_edit_score > 0.1 and unrelated_score == 0


def test_exact_duplicates_do_not_push_terms_out_of_idf_band(spark):
    texts = ["copied"] * 100 + [
        "paired one",
        "paired two",
        *(f"lone{i}" for i in range(7)),
    ]
    lexicon = build_idf_lexicon(
        make_documents(spark, texts), band=(math.log(2), math.log(6))
    ).collect()
    [copied_hash], [paired_hash] = term_hashes("copied"), term_hashes("paired")
    expected = {copied_hash: math.log(10), paired_hash: math.log(5)}
    assert {row.term: row.idf for row in lexicon} == pytest.approx(expected)
    assert not any(row.common for row in lexicon)
