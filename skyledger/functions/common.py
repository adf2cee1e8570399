"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, explode, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Convert `value` to a Column, treating a string as a column name and a number as a literal."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide two integers or two intervals with exact integer division, truncating towards zero."""
    return call_function("div", as_column(dividend), as_column(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Check that `value` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def with_pushdown_barrier(value: ColumnOrName) -> Column:
    """Block predicate pushdown so that downstream filters and joins do not recompute `value`.

    Catalyst pushes a filter through a projection by inlining the projected expression.
    It does not do so through a generator, and exploding a one-element array preserves every row.
    """
    return explode(array(value))
