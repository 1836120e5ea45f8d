"""General helpers for writing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat_ws,
    explode,
    lit,
    transform,
)

ColumnOrName = Column | str

LIST_SEPARATOR = "; "


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it.

    Spark does not eliminate common subexpressions inside lambdas, so without this an array that
    is indexed from a lambda would be recomputed for every element.
    """
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Pushdown inlines a column's expression into every downstream predicate that references it,
    but it stops at a generator.
    """
    return explode(array(value))


def or_blank(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_to_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def joined(values: ColumnOrName) -> Column:
    """Join a string array with `LIST_SEPARATOR`, skipping nulls. Return '' for a null array."""
    return concat_ws(LIST_SEPARATOR, values)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def fraction_sort_keys_desc(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys that put non-negative fractions in exact descending order.

    Doubles lack the precision to distinguish close fractions of large counts. The integer part
    plus 25 decimal places is enough for denominators up to three trillion.
    """
    remainder = (numerator % denominator).cast("decimal(13,0)")
    return [
        integer_divide(numerator, denominator).desc(),
        (remainder / denominator.cast("decimal(24,0)")).desc(),
    ]
