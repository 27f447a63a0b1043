"""Exact decimal rounding for rates, shares and per-unit figures.

Rates are computed from integer counts and money in cents, so that a value
exactly halfway rounds up (away from zero), e.g. 23/160 is 14.38%, which a
double would give as 14.37.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(num: Column, den: Column, places: int, precision: int,
                  num_places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` is an integer or a decimal with ``num_places`` decimals (money has
    two); ``den`` is a positive integer.  NULL when ``den`` is 0 or NULL.
    The arithmetic stays in whole numbers: with ``N = num * 10^(places)`` the
    result is ``sign(N) * ((2|N| + den) div 2 den) / 10^places``.
    """
    if num_places:
        n = (num.cast("decimal(38,%d)" % num_places) * F.lit(10 ** places)).cast("decimal(38,0)")
    else:
        n = num.cast("decimal(38,0)") * F.lit(10 ** places)
    n = n.cast("decimal(38,0)")
    d = F.greatest(den.cast("decimal(38,0)"), F.lit(1).cast("decimal(38,0)"))
    x = F.abs(n) * 2 + d
    q = ((x - x % (d * 2)) / (d * 2)).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    scaled = (signed / F.lit(10 ** places)).cast(f"decimal({precision},{places})")
    return F.when(den > 0, scaled)


def pct(part: Column, whole: Column, places: int, precision: int) -> Column:
    """Percentage ``100 * part / whole`` rounded half up, exactly; NULL if whole is 0."""
    return half_up_ratio(part.cast("long") * 100, whole, places, precision)


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double, NULL when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
