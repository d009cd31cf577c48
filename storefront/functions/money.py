"""Money arithmetic that gives the same answer however rows are partitioned.

A plain double sum depends on the order in which partial sums are merged, which
can flip a threshold such as "revenue >= 200".  Sums therefore run over
``decimal(18,6)`` and are cast back to double; rounding goes through
``decimal(38,9)`` and rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(18,6)"

# For amounts that are sums already, which have no such bound.
TOTAL_TYPE = "decimal(38,6)"
ROUND_TYPE = "decimal(38,9)"


def exact_sum(col: Column | str, kind: str = SUM_TYPE) -> Column:
    """Order-independent sum of a double column; NULL when every value is NULL.  ``kind``
    is ``TOTAL_TYPE`` for a column of totals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(kind)).cast("double")


def round_half_up(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, half away from zero."""
    return F.round(col.cast(ROUND_TYPE), places).cast("double")


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0,
               places: int | None = 2) -> Column:
    """numerator * scale / denominator, NULL on a zero or NULL divisor, optionally rounded."""
    value = F.try_divide(numerator.cast("double") * F.lit(float(scale)),
                         denominator.cast("double"))
    value = F.when(denominator == 0, F.lit(None).cast("double")).otherwise(value)
    return round_half_up(value, places) if places is not None else value


def percent(numerator: Column, denominator: Column, places: int | None = 2) -> Column:
    """Percentage numerator * 100 / denominator, NULL on a zero divisor."""
    return safe_ratio(numerator, denominator, 100.0, places)


def exact_avg(col: Column | str) -> Column:
    """Order-independent mean of a double column over its non-NULL values (NULL when
    there are none): the exact decimal sum divided by the count."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.count(c).cast("double")
