"""Numeric expressions: rounding, lenient integers, percentages and exact means.

Rounding is always "halves away from zero" on the decimal value. Computed
doubles are taken to 10 decimal places before rounding, and ratios are formed
in decimal arithmetic, so that a true half is not lost to binary noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero, returned as a double.

    The value is first taken to 10 decimal places, so a computed double that
    stands for an exact half (196.875 computed as 196.87499999999997) is
    rounded as that half.
    """
    return F.round(_col(x).cast("decimal(38,10)"), places).cast("double")


def lenient_bigint(text: Column | str) -> Column:
    """Read text as a decimal number rounded to an integer (halves away from zero); NULL if it is not one."""
    return _col(text).try_cast("decimal(38,0)").try_cast("bigint")


def count_if(predicate: Column) -> Column:
    """Rows where the predicate holds; a NULL predicate counts as false, and no rows give 0."""
    return F.coalesce(F.count_if(predicate), F.lit(0)).cast("bigint")


def ratio_pct(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero; NULL when the denominator is 0 or NULL.

    The quotient is taken in decimal arithmetic, exact to 16 places before rounding
    (counts up to 18 digits).
    """
    num = _col(numerator).cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)")
    den = _col(denominator).cast("decimal(18,0)")
    return F.round(F.try_divide(num, den), places).cast("double")


def exact_mean(x: Column | str) -> Column:
    """Mean of a decimal column computed exactly (sum over count in decimal), then as a double.

    Spark's ``avg`` on decimals keeps only a few extra places; this keeps the
    full quotient before the final conversion.
    """
    c = _col(x)
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)")).cast("double")


def exact_mean_of_double(x: Column | str) -> Column:
    """Mean of a double column of decimal readings, summed in decimal (10 places) so the order of rows does not matter."""
    c = _col(x).cast("decimal(38,10)")
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)")).cast("double")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
