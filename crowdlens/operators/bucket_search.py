"""Executor-side part of `similarity`: search the buckets assigned to a task for similar sets."""

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of pairs or words expanded per batch.
_BATCH_SIZE = 2**17


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the position of every element in the given ranges."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )


def _expand_ranges_in_batches(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of `_expand_ranges` in batches of bounded size."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(counts) // _BATCH_SIZE)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(counts)]):
        range_idx, positions = _expand_ranges(starts[start:end], counts[start:end])
        yield range_idx + start, positions


class _SetMatcher:
    """Holds a task's distinct word sets and tracks each one's top matches by Jaccard similarity."""

    def __init__(self, words: pa.ChunkedArray, threshold: Fraction, limit: int):
        self.part = threshold.numerator
        self.whole = threshold.denominator
        self.limit = limit
        self.size = pc.list_value_length(words).to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        unique_words, self.word = np.unique(
            pc.list_flatten(words).to_numpy(), return_inverse=True
        )
        self.vocabulary = len(unique_words)
        self._uses = (
            np.repeat(np.arange(len(words)) * len(unique_words), self.size) + self.word
        )
        bits = np.uint64(1) << (self.word // 2 % 64).astype(np.uint64)
        mask_idx = self.word % 2
        self._masks = [
            np.bitwise_or.reduceat(bits * (mask_idx == n), self.start) for n in (0, 1)
        ]
        self.other = np.zeros((len(words), min(limit, len(words))), np.int64)
        self.similarity = np.zeros(self.other.shape)

    def unsatisfied(self, set_ids: np.ndarray) -> np.ndarray:
        return self.similarity[set_ids, -1] == 0

    def compare(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Compare the given pairs of sets and record those that meet the threshold."""
        # Bitmap filter: each bit on which two sketches differ implies a word in only one set.
        hamming_distance = sum(
            np.bitwise_count(mask[queries] ^ mask[candidates]) for mask in self._masks
        )
        size_sums = self.size[queries] + self.size[candidates]
        may_match = self._enough((size_sums - hamming_distance) >> 1, size_sums) & (
            queries != candidates
        )
        queries, candidates, size_sums = (
            queries[may_match],
            candidates[may_match],
            size_sums[may_match],
        )
        overlap = np.zeros(len(queries), np.int64)
        for pair_idx, positions in _expand_ranges_in_batches(
            self.start[candidates], self.size[candidates]
        ):
            lookup_keys = queries[pair_idx] * self.vocabulary + self.word[positions]
            is_shared = (
                self._uses.take(np.searchsorted(self._uses, lookup_keys), mode="clip")
                == lookup_keys
            )
            overlap += np.bincount(pair_idx[is_shared], minlength=len(queries))
        is_match = self._enough(overlap, size_sums)
        self._keep_best(
            queries[is_match],
            candidates[is_match],
            (overlap / (size_sums - overlap))[is_match],
        )

    def _enough(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return overlap * (self.whole + self.part) >= size_sums * self.part

    def _keep_best(
        self, queries: np.ndarray, matches: np.ndarray, similarity: np.ndarray
    ) -> None:
        updated_ids = np.unique(queries)
        top_k = self.other.shape[1]
        queries = np.append(queries, np.repeat(updated_ids, top_k))
        matches = np.append(matches, self.other[updated_ids])
        similarity = np.append(similarity, self.similarity[updated_ids])
        order = np.lexsort((matches, -similarity, queries))
        order = order[
            np.diff((queries * len(self.size) + matches)[order], prepend=-1) != 0
        ]
        rank = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order = order[rank < top_k]
        rank = rank[rank < top_k]
        self.other[queries[order], rank] = matches[order]
        self.similarity[queries[order], rank] = similarity[order]


def _search_level(
    matcher: _SetMatcher, entries: np.ndarray, level: int, bucket_limit: int
) -> list[np.ndarray]:
    """Search buckets of `level` shared words, and return batches of those that need splitting.

    `entries` has four rows: bucket, set id, number of words consumed, and the searching flag.
    """
    stride = matcher.size.max() + 1
    sort_keys = (
        np.unique(entries[0], return_inverse=True)[1] * stride
        + matcher.size[entries[1]]
    )
    order = np.argsort(sort_keys, kind="stable")
    (_, set_ids, consumed, searching), sort_keys = entries[:, order], sort_keys[order]
    bucket, size = np.divmod(sort_keys, stride)

    # Positional filter: a set's remaining words bound the overlap, and so a candidate's size.
    max_size = stride - 1
    if matcher.part:
        max_size = (level + size - consumed) * (
            matcher.whole + matcher.part
        ) // matcher.part - size
    starts = np.searchsorted(sort_keys, bucket * stride)
    num_candidates = (
        np.searchsorted(sort_keys, bucket * stride + np.clip(max_size + 1, 0, stride))
        - starts
    )
    is_oversized = num_candidates > bucket_limit
    num_comparisons = (
        np.where(
            is_oversized, np.minimum(num_candidates, matcher.limit + 1), num_candidates
        )
        * searching
    )
    for query_idx, candidate_idx in _expand_ranges_in_batches(starts, num_comparisons):
        matcher.compare(set_ids[query_idx], set_ids[candidate_idx])

    searching = searching * is_oversized * matcher.unsatisfied(set_ids)
    is_active = (np.bincount(bucket, searching)[bucket] > 0) & (num_candidates > 0)
    remaining = np.stack([bucket, set_ids, consumed, searching])[:, is_active]
    return np.split(
        remaining,
        np.unique(np.searchsorted(remaining[0], remaining[0, :: _BATCH_SIZE // 8])),
        axis=1,
    )[1:]


def search_buckets(
    entries: pa.Table, level: int, threshold: Fraction, limit: int, bucket_limit: int
) -> pa.Table:
    """Return up to `limit` matches for each searching `node` among the entries in its buckets."""
    entries = entries.sort_by("node")
    _, first_idx, set_ids = np.unique(
        entries["node"], return_index=True, return_inverse=True
    )
    nodes = entries["node"].take(first_idx)
    matcher = _SetMatcher(entries["words"].take(first_idx), threshold, limit)
    root_entries = np.stack(
        [entries["bucket"], set_ids, entries["used"], entries["searching"]]
    )
    pending = [
        (batch, level)
        for batch in _search_level(matcher, root_entries, level, bucket_limit)
    ]
    while pending:
        (bucket, set_ids, consumed, searching), parent_level = pending.pop()
        size, level = matcher.size[set_ids], parent_level + 1
        prefix_length = (
            size - np.maximum(-(-size * matcher.part // matcher.whole), level) + level
        )
        parent, word_idx = _expand_ranges(
            consumed, np.maximum(prefix_length - consumed, 0)
        )
        bucket = (
            bucket[parent] * matcher.vocabulary
            + matcher.word[matcher.start[set_ids[parent]] + word_idx]
        )
        searching = searching * matcher.unsatisfied(set_ids)
        child_entries = np.stack(
            [bucket, set_ids[parent], word_idx + 1, searching[parent]]
        )
        pending += [
            (batch, level)
            for batch in _search_level(matcher, child_entries, level, bucket_limit)
        ]
    match_idx = np.nonzero(matcher.similarity)
    columns = [
        nodes.take(match_idx[0]),
        nodes.take(matcher.other[match_idx]),
        matcher.similarity[match_idx],
    ]
    return pa.table(columns, ["node", "other", "similarity"])
