"""Test token alignment against each library's native encoding and a brute-force pairwise comparison."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crowdlens.llm.queries import token_alignments
from crowdlens.llm.token_alignment import (
    align_tokens,
    count_links,
    align_with_link_counts,
)
from crowdlens.llm.tokenizer_pair import encode_both, load_tokenizer_pair
from tests.llm.odd_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import column, make_df, records, read_table_rows

_PARTS = [
    *"aZ9 '\t\n\r-.é中🚀\xa0\x85\u2003\u3000\x1c",
    "  ",
    "'s",
    "'re",
    "the",
    "<s>",
    "\n\n",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(_PARTS, k=40)) for seed in range(300)
]
ALIGNMENT_RULES = {
    "overlap": lambda a, b: a[0] < b[1] and b[0] < a[1],
    "start": lambda a, b: a[0] == b[0],
    "end": lambda a, b: a[1] == b[1],
    "same": lambda a, b: a == b,
}


@pytest.fixture(scope="module")
def pair():
    return load_tokenizer_pair()


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=vocabulary_file("piece_bpe_32k.model")
    )


def ids_by_end(text: str | None) -> tuple[dict[int, int], dict[int, int]]:
    """Return each tokenizer's token IDs for the full text, keyed by end byte offset."""
    if not text or "▁" in text:
        return {}, {}
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    b_sizes = (
        b_tokenizer.is_byte(i)
        or len(b_tokenizer.id_to_piece(i).replace("▁", " ").encode())
        for i in b_ids
    )
    a_ends = accumulate(map(len, a_encoding.tokens))
    return dict(zip(a_ends, a_encoding.ids)), dict(zip(accumulate(b_sizes), b_ids))


def expected_alignment_summaries(texts: list[str | None]) -> list[tuple]:
    encoded = list(map(ids_by_end, texts))
    links_per_doc = [[(a[end], b[end]) for end in a if end in b] for a, b in encoded]
    link_counts = Counter(link for links in links_per_doc for link in links)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def summarize(a: dict, b: dict, links: list) -> tuple:
        groups_per_side = (
            "".join(
                f"{i}{';' if end in other else ','}" for end, i in side.items()
            ).split(";")[:-1]
            for side, other in ((a, b), (b, a))
        )
        serialized = ";".join(map("|".join, zip(*groups_per_side)))
        n_best = sum(link_counts[link] == max_counts[link[1]] for link in links)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        return (
            len(a),
            len(b),
            len(links),
            len(links),
            n_best,
            sum(map(link_counts.get, links)),
            digest,
        )

    return [summarize(a, b, links) for (a, b), links in zip(encoded, links_per_doc)]


def test_summaries_match_python_reference_on_full_texts(spark, samples, tmp_path):
    sample_texts = [
        row["text"] for row in read_table_rows(samples / "sf0.001", "documents")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *RANDOM_TEXTS,
        *sample_texts,
        LONG_TEXT,
        "-" * 50_000,
        "a <|endoftext|> b",
        None,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    result_df = token_alignments(spark, write_corpus(tmp_path, documents=rows))
    bigint_columns = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    assert result_df.dtypes == [
        *((name, "bigint") for name in bigint_columns),
        ("groups_sha256", "string"),
    ]
    assert [
        row[1:] for row in sorted(result_df.collect())
    ] == expected_alignment_summaries(texts)


@pytest.mark.parametrize("rule", ALIGNMENT_RULES)
def test_groups_and_links_match_brute_force(spark, pair, rule):
    texts = [*EDGE_CASE_TEXTS, *RANDOM_TEXTS[:40], prose(1, lang="de"), "=" * 700]
    docs_df = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "tokens", encode_both(pair)
    )
    for row in records(
        docs_df.select("text", align_tokens(pair, rule=rule).alias("found"))
    ):
        (a, b), actual = ids_by_end(row["text"]), row["found"]
        a_spans, b_spans = (list(enumerate(pairwise([0, *side]))) for side in (a, b))
        expected = [
            (i, j)
            for i, x in a_spans
            for j, y in b_spans
            if ALIGNMENT_RULES[rule](x, y)
        ]
        assert list(zip(actual["a_linked"], actual["b_linked"])) == expected
        for name, side in (("a", a), ("b", b)):
            assert actual[f"{name}_ids"] == list(side.values())
            assert actual[f"{name}_groups"] == [
                sum(boundary < end for boundary in a.keys() & b) for end in side
            ]


def test_token_ids_are_unchanged_when_chunk_cache_overflows(spark, pair, monkeypatch):
    monkeypatch.setattr("crowdlens.llm.tokenizer_pair._BYTES_PER_SLICE", 500)
    monkeypatch.setattr("crowdlens.llm.tokenizer_pair._REMEMBERED_BYTES", 2_000)
    texts = [*map(prose, range(40)), *EDGE_CASE_TEXTS]
    actual = column(make_documents(spark, texts), encode_both(pair))
    assert [list(tokens.values()) for tokens in actual] == [
        [list(side.values()) for side in ids_by_end(text)] for text in texts
    ]


def test_unseen_token_pair_has_zero_count(spark, pair):
    reference_df, target_df = (
        make_documents(spark, texts).withColumn("tokens", encode_both(pair))
        for texts in (["the the", "the the"], ["the cat"])
    )
    link_counts = count_links(reference_df, pair)
    [actual] = column(target_df, align_with_link_counts(pair, link_counts))
    assert (actual["counts"], actual["best"]) == ([4, 0], [True, False])
    with pytest.raises(ValueError, match="as a table"):
        align_with_link_counts(pair, link_counts, rule="overlap")


def test_invalid_utf8_yields_no_tokens(spark, pair):
    # Deliberately corrupted for this test.
    docs_df = make_df(spark, "raw binary", [(b"bad \xff byte",)]).selectExpr(
        "string(raw) AS text"
    )
    assert column(docs_df, encode_both(pair)) == [{"a_ids": [], "b_ids": []}]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_tokens(spark, tmp_path, texts):
    corpus_dir = write_corpus(tmp_path, documents=[{"text": text} for text in texts])
    assert token_alignments(spark, corpus_dir).collect() == [
        (None, 0, 0, 0, 0, 0, 0, "")
    ] * len(texts)


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="without a normalizer"):
        load_tokenizer_pair(vocabulary_file("word_bpe_49k.json"))
