"""Utilities for processing text as NumPy arrays within a task, sliced to bound memory usage.

A list of lists is stored as flat values plus `offsets`:
list i is `values[offsets[i]:offsets[i+1]]`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from crowdlens.functions.columns import ColumnOrName, or_blank

SLICE_BYTES = 2**21
SPACE = ord(" ")


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return or_blank(text).cast("binary")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive lists to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the list sizes."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_offsets(sizes)[list_indices],
    )


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `max_size`.

    An element larger than `max_size` gets its own slice.
    """
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_text_batches(
    batches: Iterator, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` bytes in the `text` column.

    A text larger than `max_bytes` is kept whole in its own slice.
    """
    for batch in batches:
        sizes = np.diff(flatten_binary_array(batch["text"])[1])
        yield from (batch[row_slice] for row_slice in bounded_slices(sizes, max_bytes))
    release_memory()


def release_memory() -> None:
    """Release unused memory at the end of a task, since Spark keeps idle workers alive."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    batch_fn: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    text: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
    **extra_cols: Column,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to size-bounded slices of `text` and `extra_cols`.

    Spark broadcasts anything captured by `batch_fn`, such as a model, to the executors.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            batch_fn,
            slice_text_batches(
                map(pa.RecordBatch.from_struct_array, batches), slice_bytes
            ),
        )

    # The UDF is deterministic; the flag only stops Catalyst from duplicating the call in filters.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return udf(struct(to_utf8_bytes(text).alias("text"), *aliased_cols))


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Tokenize on `separators`, lowercasing A-Z. Return the words and each text's word offsets."""
    data, offsets = flatten_binary_array(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 well-distributed bits with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def uniform_from_seeds(seeds: np.ndarray) -> np.ndarray:
    """Map each integer seed to a uniform pseudorandom float in [0, 1)."""
    return (splitmix64(seeds) >> 11) * 2.0**-53
