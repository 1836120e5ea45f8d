"""Exact token statistics from a histogram of encoded lengths.

The corpus is tokenized once and aggregated to one row per distinct length, at most about
sqrt(2 x tokens) rows. Totals, quantiles and context-limit statistics follow from their suffix sums.
"""

import base64
import re
from collections.abc import Sequence
from decimal import Decimal
from itertools import cycle

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from crowdlens.functions.columns import ColumnOrName, null_to_zero
from crowdlens.llm.batches import apply_text_udf
from crowdlens.llm.tokenizer_files import read_tokenizer_file
from crowdlens.operators.skew import with_running_values
from crowdlens.session import materialize_as_table

# The published pre-tokenization regex that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The Unicode whitespace characters matched by \s in SPLIT_PATTERN.
_WHITESPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# The tokenizer's regex engine overflows its stack on a run of about a million whitespace characters.
# SPLIT_PATTERN always matches such a run as one pre-token (minus its last character if a word
# follows), so long runs are split out first.
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{100000,}})(?={_WHITESPACE}|\Z)"
)


def count_tokens(text: ColumnOrName, ranks_path: str | None = None) -> Column:
    """Count the tokens in a full text using a .tiktoken rank file. Null or empty text returns 0.

    Special token strings are encoded as ordinary text.
    """
    lines = read_tokenizer_file(ranks_path, "byte_bpe_50k.tiktoken").splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    standard_encoding, merge_only_encoding = (
        tiktoken.Encoding(
            "lengths", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, r"(?s).+")
    )

    def count_text_tokens(doc_text: str) -> int:
        parts = zip(
            cycle([standard_encoding, merge_only_encoding]),
            _LONG_WHITESPACE_RUN.split(doc_text),
        )
        return sum(len(encoding.encode_ordinary(part)) for encoding, part in parts)

    def count_batch_tokens(batch: pa.RecordBatch) -> pa.Array:
        texts = (data.decode(errors="replace") for data in batch["text"].to_pylist())
        return pa.array(map(count_text_tokens, texts), pa.int64())

    return apply_text_udf(count_batch_tokens, "long", text)


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Return the number of `documents` for each distinct `length`, output as `n_tokens`.

    `documents_from` and `tokens_from` are suffix sums over this and all greater lengths.
    `quantile` is the fraction of documents of at most this length, and `truncated_tokens` is how
    many of `total_tokens` remain if every document is truncated to this length.

    Duplicate rows are counted, and null lengths are treated as 0. Empty input gives empty output.
    """
    n_tokens = col("n_tokens")
    documents = col("documents")
    lengths_df = docs.select(null_to_zero(length).cast("long").alias("n_tokens"))
    counts_df = materialize_as_table(
        lengths_df.groupBy(n_tokens).agg(count("*").alias("documents"))
    )
    tokens = n_tokens * documents
    totals = counts_df.agg(F.sum(documents), F.sum(tokens)).first()
    total_documents, total_tokens = (lit(total).cast("long") for total in totals)
    running_sums = {"longer": documents, "longer_tokens": tokens}
    longer_documents, longer_tokens = map(col, running_sums)
    return with_running_values(counts_df, [], [-n_tokens], running_sums).select(
        n_tokens,
        documents,
        (longer_documents + documents).alias("documents_from"),
        (longer_tokens + tokens).alias("tokens_from"),
        ((total_documents - longer_documents) / total_documents).alias("quantile"),
        (total_tokens - longer_tokens + longer_documents * n_tokens).alias(
            "truncated_tokens"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def _aggregate_to_rows(histogram: DataFrame, aggregates: list[Column]) -> DataFrame:
    return histogram.agg(array(*aggregates).alias("answers")).select(inline("answers"))


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` that covers each `share` of documents, or null if none does."""

    def build_quantile_agg(probability: float) -> Column:
        cumulative_documents = (
            col("total_documents") - col("documents_from") + col("documents")
        )
        meets_threshold = cumulative_documents >= col("total_documents") * lit(
            Decimal(str(probability))
        )
        min_length = F.min(when(meets_threshold, col("n_tokens")))
        return struct(
            lit(float(probability)).alias("share"), min_length.alias("n_tokens")
        )

    return _aggregate_to_rows(
        histogram, [build_quantile_agg(probability) for probability in probabilities]
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_lost` and `tokens_kept` for each `context_limit`."""

    def build_truncation_agg(limit: int) -> Column:
        exceeds_limit = col("n_tokens") > limit
        documents_cut = null_to_zero(F.max(when(exceeds_limit, col("documents_from"))))
        tokens_lost = (
            null_to_zero(F.max(when(exceeds_limit, col("tokens_from"))))
            - documents_cut * limit
        )
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            documents_cut.alias("documents_cut"),
            tokens_lost.alias("tokens_lost"),
            (null_to_zero(F.max("total_tokens")) - tokens_lost).alias("tokens_kept"),
        )

    return _aggregate_to_rows(
        histogram, [build_truncation_agg(limit) for limit in limits]
    )
