"""Test the length histogram and check token counts against an independent tokenizer implementation."""

import base64
import math

import pytest
import tiktoken
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from crowdlens.llm.token_counts import (
    SPLIT_PATTERN,
    count_tokens,
    length_histogram,
    length_quantiles,
    truncation_totals,
)
from crowdlens.llm.tokenizer_files import read_tokenizer_file
from tests.llm.odd_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import column, make_df

LENGTHS = [0, 0, 1, 5, 5, 5, 8, 13, 13, 400]


@pytest.fixture(scope="module")
def histogram(spark):
    df = make_df(spark, "documents long", [(length or None,) for length in LENGTHS])
    return length_histogram(with_conflicting_columns(df), col("documents"))


def test_token_counts_match_reference_tokenizer(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(2, lang="de"),
        LONG_TEXT,
        " " * 1_100_000 + "x",
    ]
    reference = Tokenizer.from_buffer(read_tokenizer_file(None, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    expected = [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert column(make_documents(spark, texts), count_tokens("text")) == expected


def test_regex_splitting_is_consistent_across_text_lengths(spark):
    lines = read_tokenizer_file(None, "byte_bpe_50k.tiktoken").splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # Regex engines disagree on whether U+088F, a recent Unicode addition, is a letter.
    texts = ["a\u088f's " * repeats for repeats in (9, 99_999, 100_002)]
    whitespace_runs = ["\n" * 100_001, "\n" * 100_002, " \u3000" * 70_000 + " "]
    texts += [
        run.join(affixes)
        for run in whitespace_runs
        for affixes in (("a", "b"), ("", "\x1c"), (" ", " "))
    ]
    expected = [len(reference.encode_ordinary(text)) for text in texts]
    assert column(make_documents(spark, texts), count_tokens("text")) == expected


def test_suffix_sums_give_quantiles_and_truncated_totals(histogram):
    assert sorted(map(tuple, histogram.collect())) == [
        (
            limit,
            LENGTHS.count(limit),
            sum(length >= limit for length in LENGTHS),
            sum(length for length in LENGTHS if length >= limit),
            sum(length <= limit for length in LENGTHS) / 10,
            sum(min(length, limit) for length in LENGTHS),
            10,
            sum(LENGTHS),
        )
        for limit in sorted(set(LENGTHS))
    ]


def test_histogram_supports_arbitrary_limits_and_quantiles(histogram):
    limits = [0, 4, 5, 6, 400, 4096]
    quantiles = [0.1, 0.3, 0.31, 0.7, 1]
    assert list(map(tuple, truncation_totals(histogram, limits).collect())) == [
        (
            limit,
            sum(length > limit for length in LENGTHS),
            sum(max(length - limit, 0) for length in LENGTHS),
            sum(min(length, limit) for length in LENGTHS),
        )
        for limit in limits
    ]
    expected = [
        LENGTHS[math.ceil(round(10 * quantile, 6)) - 1] for quantile in quantiles
    ]
    assert column(length_quantiles(histogram, quantiles), "n_tokens") == expected


def test_empty_table_has_no_tokens(spark):
    empty_histogram = length_histogram(make_documents(spark, []), count_tokens("text"))
    assert empty_histogram.isEmpty()
    assert column(truncation_totals(empty_histogram, [8]), "tokens_kept") == [0]
    assert column(length_quantiles(empty_histogram, [0.5]), "n_tokens") == [None]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        count_tokens("text")
