"""Rounding and division helpers.

Two rounding rules are in use: report columns computed in SQL round halves away
from zero, headline figures round halves to even. Divisions never raise: a zero
or NULL divisor gives NULL, except for the percentage change, where a zero base
gives 0.0 by definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    return F.round(_col(c).cast("double"), digits)


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even."""
    return F.bround(_col(c).cast("double"), digits)


def safe_div(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL for a NULL or zero divisor."""
    den = _col(denominator).cast("double")
    return F.when(den != 0, _col(numerator).cast("double") / den)


def pct_change(first, last, digits: int = 1) -> Column:
    """``(last - first) / first * 100`` rounded half to even.

    0.0 when ``first`` is 0, NULL when either input is NULL.
    """
    f = _col(first).cast("double")
    l_ = _col(last).cast("double")
    return (
        F.when(f.isNull() | l_.isNull(), F.lit(None).cast("double"))
        .when(f == 0, F.lit(0.0))
        .otherwise(F.bround((l_ - f) / f * 100.0, digits))
    )
