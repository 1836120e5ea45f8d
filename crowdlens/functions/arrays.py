"""Deduplication and frequency counts for array columns.

Counting sorts each array and measures the runs of equal elements, so it is O(n log n) in the
array length and needs no shuffle. Arrays to be counted must not contain nulls.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
)

from crowdlens.functions.columns import ColumnOrName, bind

_INDEX_BITS = 32


def distinct_elements(values: ColumnOrName) -> Column:
    """Return the distinct non-null elements in first-seen order, or an empty array for null."""
    return coalesce(array_distinct(array_compact(values)), array())


def _transform_runs(
    sorted_values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(start_index, length)` to each run of equal elements in a sorted array."""

    def map_runs(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, size(boundaries))
        return transform(ends, lambda end, i: func(boundaries[i], end - boundaries[i]))

    def is_boundary(index: Column) -> Column:
        return ~get(sorted_values, index).eqNullSafe(get(sorted_values, index - 1))

    return bind(F.filter(sequence(lit(0), size(sorted_values)), is_boundary), map_runs)


def histogram(values: Column) -> Column:
    """Return a map from each distinct element to its count, with keys in ascending order."""

    def count_runs(sorted_values: Column) -> Column:
        return _transform_runs(
            sorted_values,
            lambda start, length: struct(sorted_values[start], length.cast("long")),
        )

    return map_from_entries(bind(sort_array(values), count_runs))


def most_frequent(values: Column, limit: int) -> Column:
    """Return the `limit` most frequent elements, ordered by count descending, then by value."""

    def select_top(sorted_values: Column) -> Column:
        # Pack each run into a long, with the negated length in the high bits and the start index
        # in the low bits. Longs sort much faster than structs.
        sort_keys = _transform_runs(
            sorted_values,
            lambda start, length: start - shiftleft(length.cast("long"), _INDEX_BITS),
        )
        return transform(
            F.slice(sort_array(sort_keys), 1, limit),
            lambda sort_key: sorted_values[
                sort_key.bitwiseAND(2**_INDEX_BITS - 1).cast("int")
            ],
        )

    return bind(sort_array(values), select_top)
