"""Align two tokenizations of the same bytes, to transfer labels or logits between models.

Each token is a byte interval. The A and B tokens of a slice of texts are sorted together by start
offset. A group ends where the next start reaches the running maximum of the end offsets, which is a
token boundary for both tokenizers. Within a group, each token overlaps the most recently started
token from the other tokenizer, so all overlaps are found in linear time regardless of group size.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, shiftright

from crowdlens.functions.columns import ColumnOrName
from crowdlens.llm.batches import (
    binary_array,
    bounded_slices,
    flatten_binary_array,
    flatten_list_array,
    list_array,
    release_memory,
    struct_array,
    sum_lists,
)
from crowdlens.llm.tokenizer_pair import ENCODED_FIELDS, TokenizerPair

# The boundaries that two overlapping tokens must share to be linked under each rule.
LINK_RULES = {
    "overlap": (),
    "start": ("starts",),
    "end": ("ends",),
    "same": ("starts", "ends"),
}

_ALIGNMENT_FIELDS = f"""{ENCODED_FIELDS}, a_groups: array<int>, b_groups: array<int>,
    a_linked: array<int>, b_linked: array<int>"""
_SUMMARY_FIELDS = """n_a: long, n_b: long, n_groups: long, n_links: long, n_best: long, count_sum: long,
    groups_sha256: string"""
_TOKENS_PER_SLICE = 2**17


class _Alignment(NamedTuple):
    """Each token's group and each link's token indices, in order, over a slice of concatenated texts."""

    a_groups: np.ndarray
    b_groups: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def _align_intervals(a_sizes: np.ndarray, b_sizes: np.ndarray, rule: str) -> _Alignment:
    """Align two sequences of contiguous intervals, given by size, that cover the same bytes."""
    n_a = len(a_sizes)
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((np.arange(len(starts)) >= n_a, starts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])
    groups = np.empty(len(order), np.int32)
    groups[order] = np.cumsum(is_group_start) - 1

    latest_a = np.maximum.accumulate(np.where(order < n_a, order, 0))[~is_group_start]
    latest_b = np.maximum.accumulate(order)[~is_group_start]
    for name in LINK_RULES[rule]:
        boundaries = {"starts": starts, "ends": ends}[name]
        shares_boundary = boundaries[latest_a] == boundaries[latest_b]
        latest_a = latest_a[shares_boundary]
        latest_b = latest_b[shares_boundary]
    return _Alignment(groups[:n_a], groups[n_a:], latest_a, latest_b - n_a)


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> pa.Array:
    return pa.array(a_ids.astype(np.int64) << 32 | b_ids)


class _Aligner:
    """The state a task needs to align encoded texts: each token ID's byte length and the link rule."""

    def __init__(self, tokenizers: TokenizerPair, rule: str):
        if rule not in LINK_RULES:
            raise ValueError(
                f"the rule for links must be one of {list(LINK_RULES)}, not {rule!r}"
            )
        self.a_sizes = pc.binary_length(tokenizers.a_bytes).to_numpy()
        self.b_sizes = pc.binary_length(tokenizers.b_bytes).to_numpy()
        self.rule = rule

    def align(self, encoded: pa.Array) -> tuple[_Alignment, pa.Array]:
        """Return the alignment of a slice and the packed token ID pair of each link."""
        a_ids, b_ids = (
            flatten_list_array(encoded.field(side))[0] for side in ("a_ids", "b_ids")
        )
        alignment = _align_intervals(
            self.a_sizes[a_ids], self.b_sizes[b_ids], self.rule
        )
        return alignment, _pack_id_pairs(
            a_ids[alignment.a_linked], b_ids[alignment.b_linked]
        )


def _split_by_text(
    encoded: pa.Array, alignment: _Alignment, **link_fields: np.ndarray
) -> pa.Array:
    """Return one struct per text, with group and token indices relative to the start of that text."""
    ids = {side: encoded.field(side) for side in ("a_ids", "b_ids")}
    a_offsets, b_offsets = (
        flatten_list_array(id_lists)[1] for id_lists in ids.values()
    )
    link_offsets = np.searchsorted(alignment.a_linked, a_offsets)
    first_groups = np.append(alignment.a_groups, 0)[a_offsets]

    def to_local_indices(
        indices: np.ndarray, offsets: np.ndarray, base_indices: np.ndarray
    ) -> pa.Array:
        local_indices = indices - np.repeat(base_indices[:-1], np.diff(offsets))
        return list_array(local_indices.astype(np.int32), offsets)

    return struct_array(
        **ids,
        a_groups=to_local_indices(alignment.a_groups, a_offsets, first_groups),
        b_groups=to_local_indices(alignment.b_groups, b_offsets, first_groups),
        a_linked=to_local_indices(alignment.a_linked, link_offsets, a_offsets),
        b_linked=to_local_indices(alignment.b_linked, link_offsets, b_offsets),
        **{
            name: list_array(values, link_offsets)
            for name, values in link_fields.items()
        },
    )


def _iter_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for encoded in batches:
        token_counts = encoded.field("a_ids").value_lengths().to_numpy()
        yield from (
            encoded[row_slice]
            for row_slice in bounded_slices(token_counts, _TOKENS_PER_SLICE)
        )
    release_memory()


def _apply_per_slice(
    func: Callable[[pa.Array], pa.Array], fields: str, encoded: ColumnOrName
) -> Column:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, _iter_slices(batches))

    return arrow_udf(apply, f"struct<{fields}>")(encoded)


def align_tokens(
    tokenizers: TokenizerPair, tokens: ColumnOrName = "tokens", rule: str = "end"
) -> Column:
    """Return a text's alignment groups and links, given its `tokens` from `encode_both`.

    The struct includes the input IDs. `a_groups` and `b_groups` hold each token's 0-based group, and
    link i connects the tokens at indices `a_linked[i]` and `b_linked[i]`. Depending on `rule`, two
    tokens are linked if they `overlap`, share a `start`, share an `end` or cover the `same` bytes.
    A text with no tokens gets empty lists.
    """
    aligner = _Aligner(tokenizers, rule)
    return _apply_per_slice(
        lambda rows: _split_by_text(rows, aligner.align(rows)[0]),
        _ALIGNMENT_FIELDS,
        tokens,
    )


def count_links(
    encoded_df: DataFrame,
    tokenizers: TokenizerPair,
    tokens: str = "tokens",
    rule: str = "end",
) -> DataFrame:
    """Return the `count` of links across all rows for each linked (`a_id`, `b_id`) pair.

    `best` flags the highest count per `b_id`, including ties. Duplicate rows count each time. Links
    are pre-aggregated within each task, so a frequent pair shuffles only one row per task.
    """
    aligner = _Aligner(tokenizers, rule)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_slices(batch.column(0) for batch in batches):
            _, pair_keys = aligner.align(rows)
            yield pa.record_batch(pair_keys.value_counts().flatten(), ["code", "count"])

    a_id = shiftright("code", 32)
    b_id = col("code").bitwiseAND(2**32 - 1)
    return (
        encoded_df.select(tokens)
        .mapInArrow(count_partition, "code long, count long")
        .groupBy(a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"))
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def align_with_link_counts(
    tokenizers: TokenizerPair,
    counts_df: DataFrame,
    tokens: ColumnOrName = "tokens",
    rule: str = "end",
) -> Column:
    """Like `align_tokens`, adding each link's `counts` and `best` from `count_links` with the same rule.

    Unseen pairs get 0 and false. The counts are sent to every task, and their size is bounded
    regardless of the corpus: when two tokens share a boundary, one is a prefix or suffix of the
    other, so there are about as many pairs as bytes in the two vocabularies (roughly 500,000).
    """
    aligner = _Aligner(tokenizers, rule)
    if not LINK_RULES[rule]:
        raise ValueError(
            "mere overlaps can pair any two ids; join their counts as a table"
        )
    counts_table = counts_df.toArrow()
    lookup_keys = _pack_id_pairs(
        counts_table["a_id"].to_numpy(), counts_table["b_id"].to_numpy()
    ).to_numpy()
    order = np.argsort(lookup_keys)
    lookup_keys = np.append(lookup_keys[order], np.iinfo(np.int64).max)
    frequencies = np.append(counts_table["count"].to_numpy()[order], 0)
    is_best = np.append(counts_table["best"].to_numpy()[order], False)

    def align_and_add_counts(rows: pa.Array) -> pa.Array:
        alignment, pair_keys = aligner.align(rows)
        dict_encoded = pair_keys.dictionary_encode()
        distinct_keys = dict_encoded.dictionary.to_numpy()
        indices = np.searchsorted(lookup_keys, distinct_keys)
        indices = np.where(lookup_keys[indices] == distinct_keys, indices, -1)[
            dict_encoded.indices.to_numpy()
        ]
        return _split_by_text(
            rows, alignment, counts=frequencies[indices], best=is_best[indices]
        )

    return _apply_per_slice(
        align_and_add_counts,
        f"{_ALIGNMENT_FIELDS}, counts: array<long>, best: array<boolean>",
        tokens,
    )


def _serialize_groups(numerals: pa.Array, aligned: pa.Array) -> pa.Array:
    """Serialize each text's IDs as `a1,a2|b1;a3|b2,b3`. `numerals` holds each ID with each delimiter."""
    (a_ids, a_offsets), (b_ids, b_offsets), (a_groups, _), (b_groups, _) = (
        flatten_list_array(aligned.field(name))
        for name in ("a_ids", "b_ids", "a_groups", "b_groups")
    )
    # A text has no more groups than A tokens, so adding the A offsets makes groups unique across texts.
    a_sort_keys = 2 * (a_groups + np.repeat(a_offsets[:-1], np.diff(a_offsets)))
    b_sort_keys = 2 * (b_groups + np.repeat(a_offsets[:-1], np.diff(b_offsets))) + 1
    sort_keys = np.concatenate([a_sort_keys, b_sort_keys])
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    offsets = a_offsets + b_offsets
    delimiter_indices = np.where(
        np.diff(sort_keys, append=-1) == 0, 0, 1 + sort_keys % 2
    )
    delimiter_indices[offsets[offsets > 0] - 1] = 3
    data, byte_offsets = flatten_binary_array(
        numerals.take(4 * np.concatenate([a_ids, b_ids])[order] + delimiter_indices)
    )
    return binary_array(data, byte_offsets[offsets])


def _summarise_slice(numerals: pa.Array, rated: pa.Array) -> pa.Array:
    (a_groups, a_offsets), (counts, link_offsets), (is_best, _) = (
        flatten_list_array(rated.field(name)) for name in ("a_groups", "counts", "best")
    )
    n_a = np.diff(a_offsets)
    serialized = _serialize_groups(numerals, rated).to_pylist()
    digests = [hashlib.sha256(text).hexdigest() if text else "" for text in serialized]
    return struct_array(
        n_a=n_a,
        n_b=rated.field("b_ids").value_lengths().cast(pa.int64()),
        n_groups=np.where(n_a > 0, np.append(a_groups, 0)[a_offsets[1:] - 1] + 1, 0),
        n_links=np.diff(link_offsets),
        n_best=sum_lists(is_best.astype(np.int64), link_offsets),
        count_sum=sum_lists(counts, link_offsets),
        groups_sha256=pa.array(digests, pa.string()),
    )


def summarise_alignment(tokenizers: TokenizerPair, rated: Column) -> Column:
    """Return totals for an `align_with_link_counts` result, plus a digest for comparing runs.

    The struct holds the numbers of tokens, groups, links and best links, the sum of the link counts,
    and `groups_sha256`: the hash of the IDs serialized as `a1,a2|b1;a3|b2,b3`, or '' if there are none.
    """
    token_ids = range(max(len(tokenizers.a_bytes), len(tokenizers.b_bytes)))
    numerals = pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in token_ids
            for delimiter in (",", "|", ";", "")
        ]
    )
    return _apply_per_slice(partial(_summarise_slice, numerals), _SUMMARY_FIELDS, rated)
