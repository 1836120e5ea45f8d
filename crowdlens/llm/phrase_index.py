"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a table of segments. Each holds the postings for about a megabyte of whole documents,
so frequent terms cause no skew and building the index needs no shuffle. A search starts from the
postings of a phrase's rarest term and intersects them with those of the next rarest, each shifted
by its term's offset in the phrase. Small phrase sets are broadcast to every segment; large ones are
routed only to candidate segments (see `phrase_routing`).

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from crowdlens.functions.columns import ColumnOrName, or_blank, null_to_zero
from crowdlens.llm.batches import (
    bounded_slices,
    enumerate_lists,
    list_array,
    sizes_to_offsets,
    split_words,
    slice_text_batches,
    to_utf8_bytes,
)
from crowdlens.llm.phrase_routing import (
    route_excerpts_to_segments,
    split_into_excerpts,
    select_index_ngrams,
)
from crowdlens.llm.rows import write_step
from crowdlens.operators.pruning import prune_by_keys
from crowdlens.operators.skew import join_lookup
from crowdlens.session import materialize_as_table

WINDOW_WORDS = 10

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_SEGMENT_BYTES = 2**20
_WINDOWS_PER_BLOCK = 2**15
_CANDIDATES_PER_BLOCK = 2**18


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, offsets = split_words(texts, _SEPARATORS)
    return words.dictionary_encode(), offsets


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SEGMENT_BYTES):
        words, offsets = _tokenize(batch["text"])
        term_ids = words.indices.to_numpy().astype(np.int64)
        postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
        fields = {
            "lengths": np.diff(offsets),
            "terms": words.dictionary,
            "frequencies": np.bincount(term_ids).astype(np.int32),
            "keys": batch["key"],
        }
        columns = {
            name: list_array(values, [0, len(values)])
            for name, values in fields.items()
        }
        byte_planes = postings.astype("<u4").view(np.uint8).reshape(-1, 4).T
        yield pa.record_batch({"positions": [byte_planes.tobytes()], **columns})


def build_index(
    docs: DataFrame, key: ColumnOrName = "doc_id", text: str = "text"
) -> DataFrame:
    """Build the inverted index, materialize it in the shared folder, and return it.

    Each `segment` holds its documents' `keys` and `lengths` in words, its `terms` with their
    `frequencies`, and their `positions`, grouped by term. Positions are 32-bit integers stored as
    four byte planes, least significant first, since the upper planes compress well. The index is a
    plain table: write it elsewhere to reuse it for later benchmarks.

    Each row is indexed as a separate document, regardless of its key. A null text has no words.
    """
    texts = docs.select(key, to_utf8_bytes(text)).toDF("key", "text")
    schema = StructType.fromDDL(
        "positions binary, lengths array<long>, terms array<binary>, frequencies array<int>"
    ).add("keys", ArrayType(texts.schema["key"].dataType))
    segments = texts.mapInArrow(_build_segments, schema)
    return materialize_as_table(
        segments.withColumn("segment", monotonically_increasing_id())
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's `segment`, position in the segment (`place`), `key` and `n_words`."""
    exploded = index.select("segment", posexplode(arrays_zip("keys", "lengths")))
    return exploded.select("segment", "pos", "col.*").toDF(
        "segment", "place", "key", "n_words"
    )


class _Phrases:
    """Tokenized items, at four bytes per word. Windows are built only where they may match.

    Rows with the same `item` are excerpts of one item; matches are attributed to the first of them.
    """

    def __init__(self, items: pa.Table, window: int):
        self.words, self.offsets = _tokenize(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.window = window
        _, first_rows, inverse = np.unique(
            items["item"], return_index=True, return_inverse=True
        )
        self.firsts = first_rows[inverse]

    def _starts(self, is_known: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows that contain only known words."""
        cum_unknown = sizes_to_offsets(~is_known)
        sizes = np.diff(self.offsets)
        starts = np.flatnonzero(
            cum_unknown[self.window :] == cum_unknown[: -self.window]
        )
        item_ends = self.offsets[np.searchsorted(self.offsets, starts, "right")]
        is_short = (
            (sizes > 0)
            & (sizes < self.window)
            & (np.diff(cum_unknown[self.offsets]) == 0)
        )
        return np.append(
            starts[starts + self.window <= item_ends], self.offsets[:-1][is_short]
        )

    def windows_among(self, terms: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the windows containing only `terms`, in blocks of (items, lengths, term id rows).

        A short item's single window is padded by repeating its last word.
        """
        term_lookup = pc.index_in(self.words.dictionary, terms).fill_null(-1)
        term_ids = term_lookup.take(self.words.indices).to_numpy()
        sizes = np.diff(self.offsets)
        starts = self._starts(term_ids >= 0)
        for block_start in range(0, len(starts), _WINDOWS_PER_BLOCK):
            block = starts[block_start : block_start + _WINDOWS_PER_BLOCK]
            items = np.searchsorted(self.offsets, block, "right") - 1
            lengths = np.minimum(sizes[items], self.window)
            word_offsets = np.minimum(np.arange(self.window), lengths[:, None] - 1)
            yield self.firsts[items], lengths, term_ids[block[:, None] + word_offsets]


class _Segment:
    """One row of the index, deserialized for searching."""

    def __init__(self, row: pa.RecordBatch):
        self.terms = row["terms"].flatten()
        self.document_starts = sizes_to_offsets(row["lengths"].flatten().to_numpy())
        self.frequencies = row["frequencies"].flatten().to_numpy()
        self.list_starts = sizes_to_offsets(self.frequencies)
        byte_planes = np.frombuffer(row["positions"][0].as_buffer(), np.uint8).reshape(
            4, -1
        )
        self.positions = np.stack(byte_planes, axis=1).view("<u4").ravel()
        term_ids = np.repeat(np.arange(len(self.terms)), self.frequencies)
        self.postings = np.append(
            term_ids << 32 | self.positions, np.iinfo(np.int64).max
        )

    def words(self) -> pa.DictionaryArray:
        """Return the term at each position."""
        term_ids = np.empty(len(self.positions), np.int32)
        term_ids[self.positions] = self.postings[:-1] >> 32
        return pa.DictionaryArray.from_arrays(term_ids, self.terms)

    def _occurs(
        self, term_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return whether each term has a posting between `low` and `high`, inclusive."""
        prefixes = term_ids << 32
        return (
            self.postings[np.searchsorted(self.postings, prefixes + low)]
            <= prefixes + high
        )

    def search(self, phrases: _Phrases, slop: int) -> Iterator[np.ndarray]:
        """Yield blocks of matches with rows (item, document, start, end), in segment positions."""
        for items, lengths, window_terms in phrases.windows_among(self.terms):
            yield from self._intersect(items, lengths, window_terms, slop)

    def _intersect(
        self,
        items: np.ndarray,
        lengths: np.ndarray,
        window_terms: np.ndarray,
        slop: int,
    ) -> Iterator[np.ndarray]:
        order = np.argsort(self.frequencies[window_terms], axis=1, kind="stable")
        sorted_terms = np.take_along_axis(window_terms, order, axis=1).astype(np.int64)
        offsets = np.minimum(order, lengths[:, None] - 1)
        term_slops = np.where(offsets > 0, slop, 0)
        shift_counts = 2 * term_slops[:, 0] + 1
        candidate_counts = self.frequencies[sorted_terms[:, 0]] * shift_counts
        for block in bounded_slices(candidate_counts, _CANDIDATES_PER_BLOCK):
            windows, candidate_idx = enumerate_lists(candidate_counts[block])
            windows += block.start
            posting_idx, shift = np.divmod(candidate_idx, shift_counts[windows])
            anchors = self.positions[
                self.list_starts[sorted_terms[windows, 0]] + posting_idx
            ]
            documents = np.searchsorted(self.document_starts, anchors, "right") - 1
            starts = anchors - offsets[windows, 0] + shift - term_slops[windows, 0]
            for rank in range(1, sorted_terms.shape[1]):
                expected = starts + offsets[windows, rank]
                tolerance = term_slops[windows, rank]
                matched = self._occurs(
                    sorted_terms[windows, rank],
                    np.maximum(expected - tolerance, self.document_starts[documents]),
                    np.minimum(
                        expected + tolerance, self.document_starts[documents + 1] - 1
                    ),
                )
                windows = windows[matched]
                documents = documents[matched]
                starts = starts[matched]
            ends = np.minimum(
                starts + lengths[windows], self.document_starts[documents + 1]
            )
            yield np.stack([items[windows], documents, starts, ends])


def _merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge each item's overlapping matches into spans."""
    matches = matches[:, np.argsort(matches[0] << 32 | matches[2])]
    items, _, starts, ends = matches
    running_max_end = np.maximum.accumulate(items << 32 | ends)
    group_starts = np.flatnonzero(
        (items << 32 | starts) >= np.append(0, running_max_end)[:-1]
    )
    return np.vstack(
        [matches[:3, group_starts], np.maximum.reduceat(ends, group_starts)]
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _search(
    index: DataFrame,
    get_phrases: Callable[[pa.RecordBatch], _Phrases],
    id_type: DataType,
    slop: int,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            segment, phrases = _Segment(row), get_phrases(row)
            if blocks := [
                _merge_overlaps(block) for block in segment.search(phrases, slop)
            ]:
                item_idx, doc_idx, starts, ends = _merge_overlaps(np.hstack(blocks))
                yield pa.record_batch(
                    {
                        "segment": pa.repeat(row["segment"][0], len(item_idx)),
                        "place": doc_idx.astype(np.int32),
                        "start": starts - segment.document_starts[doc_idx],
                        "end": ends - segment.document_starts[doc_idx],
                        "key": row["keys"].flatten().take(doc_idx),
                        "item_id": phrases.item_ids.take(item_idx),
                    }
                )

    schema = (
        StructType.fromDDL("segment long, place int, start long, end long")
        .add("key", index.schema["keys"].dataType.elementType)
        .add("item_id", id_type)
    )
    return write_step(index.mapInArrow(search_partition, schema))


def _search_by_broadcast(
    index: DataFrame, items: DataFrame, window: int, slop: int
) -> DataFrame:
    phrases = _Phrases(items.toArrow(), window)
    return _search(index, lambda row: phrases, items.schema["item_id"].dataType, slop)


def _search_by_join(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    excerpts = split_into_excerpts(items, window, _SEPARATORS)
    widths = [row["width"] for row in excerpts.select("width").distinct().collect()]

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            ngrams = select_index_ngrams(_Segment(row).words(), widths)
            yield pa.record_batch(
                {"segment": pa.repeat(row["segment"][0], len(ngrams)), "run": ngrams}
            )

    def get_routed_phrases(row: pa.RecordBatch) -> _Phrases:
        return _Phrases(pa.Table.from_struct_array(row["excerpts"].flatten()), window)

    routed = write_step(
        route_excerpts_to_segments(
            excerpts, index.mapInArrow(extract_ngrams, "segment long, run long")
        )
    )
    joined = join_lookup(
        routed, prune_by_keys(index, routed, "segment"), ["segment"], "inner"
    )
    return _search(joined, get_routed_phrases, items.schema["item_id"].dataType, slop=0)


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    broadcast_bytes: int = 2**20,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Find the spans of indexed documents that match windows of the items (`item_id`, `text`).

    A window is `window` consecutive words of an item, or all words of a shorter item; an item with
    no words has no windows. With `slop` 0 a window must match as an exact phrase. Otherwise it
    matches wherever its first word occurs and every other word is within `slop` positions of its
    expected position.

    Each output row has the document's `segment`, `place` and `key`, the `item_id`, and the
    zero-based word range [`start`, `end`). Overlapping matches of one row of `items` are merged
    into a single span.

    Items totalling up to `broadcast_bytes` (by default the size of one segment) are broadcast.
    Larger sets stay in tables and are joined to their candidate segments, which takes two scans of
    the index. Both strategies return the same spans. With nonzero `slop` no n-gram is guaranteed to
    match exactly, so items are always broadcast, in blocks of about `block_bytes` with one scan
    per block.
    """
    items = items.select("item_id", to_utf8_bytes("text").alias("text")).distinct()
    total_bytes = items.agg(null_to_zero(F.sum(length("text") + 8))).first()[0]
    items = items.withColumn("item", monotonically_increasing_id())
    if total_bytes > broadcast_bytes and not slop:
        return _search_by_join(index, items, window)
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    item_blocks = (items.filter(block_id == i) for i in range(num_blocks))
    matches = (
        _search_by_broadcast(index, block, window, slop) for block in item_blocks
    )
    return reduce(DataFrame.unionByName, matches)
