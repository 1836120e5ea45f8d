"""Route the windows of a large item set to the index segments that may contain an exact match.

Single terms are not selective enough, since a megabyte of text contains most words of most windows,
so routing uses word n-grams. Wherever a ten-word window occurs, one of its five 6-grams starts at a
position divisible by five. Joining each segment's n-grams at those positions to all n-grams of the
items therefore misses no match, and the join scales with the sum of the corpus and item sizes, not
their product. A hash collision only routes a window to an extra segment, where the search is exact.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from crowdlens.llm.batches import (
    enumerate_lists,
    flatten_binary_array,
    list_array,
    splitmix64,
    sizes_to_offsets,
    split_words,
    sum_lists,
    slice_text_batches,
)
from crowdlens.llm.rows import join_by_lookup_size, write_step
from crowdlens.operators.skew import join_lookup

_WINDOWS_PER_EXCERPT = 32
# A segment that receives more excerpts than this is searched by multiple tasks.
_EXCERPTS_PER_BUNDLE = 2**14


def _ngram_size(width: np.ndarray | int) -> np.ndarray | int:
    return width // 2 + 1


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary_array(words)
    _, positions = enumerate_lists(np.diff(offsets))
    return sum_lists(splitmix64(256 * (positions + 1) + data), offsets)


def _hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(np.max(lengths, initial=0)):
        next_hashes = splitmix64(
            hashes + word_hashes.take(starts + position, mode="clip")
        )
        hashes = np.where(position < lengths, next_hashes, hashes)
    return hashes.view(np.int64)


def select_index_ngrams(words: pa.DictionaryArray, widths: Sequence[int]) -> np.ndarray:
    """Return distinct n-gram hashes, strided so that every window of these widths contains one."""
    hashes = _hash_words(words.dictionary)[words.indices.to_numpy()]
    ngrams = [np.empty(0, np.int64)]
    for width in widths:
        ngram_size = _ngram_size(width)
        starts = np.arange(0, len(hashes) - ngram_size + 1, width - ngram_size + 1)
        ngrams.append(_hash_ngrams(hashes, starts, ngram_size))
    return pc.unique(np.concatenate(ngrams)).to_numpy()


def split_into_excerpts(items: DataFrame, window: int, separators: bytes) -> DataFrame:
    """Split items (`item`, `item_id`, `text`) into numbered excerpts that partition their windows.

    Each excerpt has the hashes of all its n-grams (`runs`) for a given `width`. This is the window
    size or, for a shorter item, its length rounded down to a power of two, which limits the number
    of distinct widths. An item with no words produces no excerpts.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, offsets = split_words(batch["text"], separators)
            window_counts = np.maximum(
                np.diff(offsets) - window + 1, np.diff(offsets) > 0
            )
            item_idx, ordinals = enumerate_lists(
                -(-window_counts // _WINDOWS_PER_EXCERPT)
            )
            starts = offsets[item_idx] + ordinals * _WINDOWS_PER_EXCERPT
            sizes = np.minimum(
                offsets[item_idx + 1] - starts, _WINDOWS_PER_EXCERPT + window - 1
            )
            widths = np.where(
                sizes < window, 2 ** np.log2(sizes).astype(np.int64), window
            )
            excerpt_idx, positions = enumerate_lists(sizes)
            word_lists = list_array(
                words.take(starts[excerpt_idx] + positions), sizes_to_offsets(sizes)
            )
            ngram_sizes = _ngram_size(widths)
            excerpt_idx, positions = enumerate_lists(sizes - ngram_sizes + 1)
            ngrams = _hash_ngrams(
                _hash_words(words),
                starts[excerpt_idx] + positions,
                ngram_sizes[excerpt_idx],
            )
            yield pa.record_batch(
                {
                    "text": pc.binary_join(word_lists, b" "),
                    "width": widths,
                    "runs": list_array(
                        ngrams, sizes_to_offsets(sizes - ngram_sizes + 1)
                    ),
                    "item": batch["item"].take(item_idx),
                    "item_id": batch["item_id"].take(item_idx),
                }
            )

    schema = StructType.fromDDL("text binary, width long, runs array<long>, item long")
    excerpts = items.mapInArrow(
        split_partition, schema.add("item_id", items.schema["item_id"].dataType)
    )
    # Materialize so that the generated ids stay stable across task retries.
    return write_step(excerpts.withColumn("excerpt", monotonically_increasing_id()))


def route_excerpts_to_segments(
    excerpts: DataFrame, segment_ngrams: DataFrame
) -> DataFrame:
    """Collect lists of `excerpts` for each `segment` that shares an n-gram (`run`) with them.

    All of an item's excerpts for a segment are in the same list, so their matches can be merged.
    """
    ngrams = excerpts.select("excerpt", explode(array_distinct("runs")).alias("run"))
    # Spark's size estimates miss the fan-out on both sides, so neither may be broadcast.
    matches = join_lookup(ngrams, segment_ngrams.hint("merge"), ["run"], "inner")
    routes = write_step(matches.drop("run").distinct())
    num_parts = ceil(count("*") / _EXCERPTS_PER_BUNDLE).alias("parts")
    routes_with_parts = join_by_lookup_size(
        routes, routes.groupBy("segment").agg(num_parts), "segment", "inner"
    )
    return (
        join_lookup(routes_with_parts, excerpts, ["excerpt"])
        .groupBy("segment", pmod(xxhash64("item"), "parts"))
        .agg(collect_list(struct("item", "item_id", "text")).alias("excerpts"))
        .select("segment", "excerpts")
    )
