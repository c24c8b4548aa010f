"""Column helpers not available in `pyspark.sql.functions`."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    explode,
    isnotnull,
    lit,
    min_by,
    negative,
    pmod,
    stack,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def truncated_div(col: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", col, lit(divisor))


def floor_to(col: ColumnOrName, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return as_column(col) - pmod(col, lit(step))


def floor_div(col: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return truncated_div(floor_to(col, divisor), divisor)


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Aggregate to the non-null value whose row has the highest weight, breaking ties by smallest value."""
    return min_by(
        value_col, when(isnotnull(value_col), struct(negative(weight_col), value_col))
    )


def pushdown_barrier(col: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into downstream filters.

    Filters are not pushed through a generator, and this one yields exactly one row per input row.
    """
    return explode(array(col))


def explode_symmetric_pair(first_col: str, second_col: str) -> Column:
    """Explode a pair of columns into two rows: (a, b) and (b, a)."""
    return stack(lit(2), first_col, second_col, second_col, first_col).alias(
        first_col, second_col
    )
