"""Exact rounded ratios.

Every published share is ``scale * num / den`` rounded half away from zero to
two places.  Doing that in floating point misplaces exact ties (201 cases in
20,000 people is 1.005 %, which a double rounds to 1.00), so the quotient is
taken in integer decimal arithmetic and only the final value becomes a double
(the nearest double to the exact rounded value).
All expressions stay built-in Column expressions and run inside whole-stage
code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 1, places: int = 2) -> Column:
    """``round(scale * num / den, places)`` with ties away from zero, as a double.

    ``num`` and ``den`` must be integral.  NULL when either is NULL or ``den``
    is 0.  The quotient is ``(2*s*|num| + |den|) div (2*|den|)`` with
    ``s = scale * 10**places``, computed exactly as ``(n - n % d) / d``.
    """
    n = _col(num).cast(_EXACT)
    d = _col(den).cast(_EXACT)
    factor = 2 * scale * 10**places
    top = F.abs(n) * F.lit(factor) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    whole = (top - top % bottom) / bottom
    # Shift the point in decimal too, so the double is the nearest one to the
    # exact result (a double division after the cast would round twice).
    shifted = whole / F.lit(Decimal(10**places))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -shifted).otherwise(shifted).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half away from zero to 2 places; NULL on a 0 or NULL divisor."""
    return rounded_ratio(num, den, scale=100)


def per_capita(value: Column | str, population: Column | str, per: int = 100_000) -> Column:
    """``per * value / population`` rounded to 2 places; NULL when population is 0 or NULL."""
    return rounded_ratio(value, population, scale=per)


def at_least_fraction(value: Column | str, base: Column | str, fraction: str | Decimal) -> Column:
    """``value >= base * fraction`` compared exactly in decimals; NULL operands fail.

    ``fraction`` is given as text or ``Decimal`` so that ``0.5`` means exactly
    one half, never a binary approximation.
    """
    frac = Decimal(str(fraction))
    threshold = _col(base).cast("decimal(30,0)") * F.lit(frac)
    return F.coalesce(_col(value).cast("decimal(30,0)") >= threshold, F.lit(False))
