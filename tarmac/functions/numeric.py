"""Exact half-up rounding of ratios.

Averages and percentages are reported to two decimals, rounding half up on the
exact decimal value of the ratio (1.005 gives 1.01).  Rounding a floating-point
mean can land on the wrong side of a tie, so the ratio is rounded with integer
arithmetic on the sum and the count instead, in 38-digit decimals that do not
overflow at any realistic table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Both inputs are whole numbers (a sum and a count).  The result is the double
    nearest to the rounded decimal.  NULL when the denominator is 0 or NULL, or
    the numerator is NULL.
    """
    num = _col(numerator).cast(_WHOLE)
    den = _col(denominator).cast(_WHOLE)
    two_den = den * F.lit(2).cast(_WHOLE)
    # floor((2 * 10^scale * |num| + den) / (2 * den)) with exact integer division
    shifted = F.abs(num) * F.lit(2 * 10**scale).cast(_WHOLE) + den
    quotient = ((shifted - shifted % two_den) / two_den).cast(_WHOLE)
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    return F.when(den != 0, signed.cast("double") / F.lit(float(10**scale)))


def half_up_percent(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0."""
    return half_up_ratio(_col(part).cast(_WHOLE) * F.lit(100).cast(_WHOLE), whole, scale)
