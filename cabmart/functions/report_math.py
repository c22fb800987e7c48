"""Report arithmetic.

Reports follow dataframe-library semantics rather than SQL: NULL group keys are
dropped, a sum over only NULLs is 0, ratios are taken on doubles, and results
are rounded half-to-even on the binary value (``rint(x * 10**d) / 10**d``).
Means of already rounded rates are carried as integer tenths so that they do
not depend on float noise or on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int) -> Column:
    """Round a double half-to-even to ``places`` decimals."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column, places: int, times: float = 1.0) -> Column:
    """``round_half_even((numerator / denominator) * times)``; NULL for a zero divisor."""
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if times != 1.0:
        q = q * F.lit(float(times))
    return round_half_even(q, places)


def sum_or_zero(col: Column) -> Column:
    """Sum that is 0, not NULL, over only NULLs."""
    return F.coalesce(F.sum(col), F.lit(0))


def tenths(rate: Column) -> Column:
    """A rate rounded to one place, as an exact integer number of tenths."""
    return F.rint(rate * F.lit(10.0)).cast("bigint")


def mean_of_tenths(tenths_col: Column) -> Column:
    """Mean of one-place rates given as tenths, rounded half-to-even to one place."""
    return F.rint(F.sum(tenths_col).cast("double") / F.count(tenths_col).cast("double")) / F.lit(10.0)
