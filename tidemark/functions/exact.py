"""Exact decimal arithmetic.

Spark divides decimals at a limited result scale and rounds the quotient before
any later ``round``; rounding twice can move a value that sits just below a
half-way point. ``ratio`` avoids the quotient altogether: it splits the
magnitude into an exact integer quotient and an exact remainder, and rounds
half away from zero from those. Multiplier and scale are folded into one
literal, so no intermediate value needs more digits than its inputs plus
seven.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(n, d, k: int, percent: bool = False) -> Column:
    """``n / d`` (times 100 when ``percent``), exact, rounded half away from zero to ``k`` places.

    NULL when ``d`` is 0 or either side is NULL. Returns ``decimal(38, k)``.
    Both sides must be decimals (or integers).
    """
    n, d = _col(n), _col(d)
    factor = (10**k) * (100 if percent else 1)
    dd = F.nullif(d, F.lit(0))
    a = F.abs(n) * F.lit(factor).cast(T.DecimalType(len(str(factor)), 0))
    b = F.abs(dd)
    r = a % b
    q = ((a - r) / b).cast(T.DecimalType(38, 0))
    q = q + F.when(r * 2 >= b, F.lit(1)).otherwise(F.lit(0))
    neg = (n < 0) != (dd < 0)
    signed = F.when(neg, -q).otherwise(q)
    if k == 0:
        return signed.cast(T.DecimalType(38, 0))
    return (signed / F.lit(10**k)).cast(T.DecimalType(38, k))


def fraction_order(n, d) -> Column:
    """A value by which fractions ``n / d`` from 0 to 1 sort exactly; NULL when ``d`` is 0.

    Both sides are ``decimal(27, 12)``. Two such fractions differ within 54 digits, which long division gives in
    five parts of 11.
    """
    digits, whole = 11, T.DecimalType(27, 0)
    rest, by = [(F.round(_col(c) * F.lit(10**12).cast(T.DecimalType(13, 0)), 0)).cast(whole) for c in (n, d)]
    by = F.nullif(by, F.lit(0).cast(whole))
    one = (rest == by).cast("long")
    parts = [one]
    rest = F.when(rest == by, F.lit(0).cast(whole)).otherwise(rest)
    for _ in range(5):
        shifted = (rest * F.lit(10**digits).cast(T.DecimalType(12, 0))).cast(T.DecimalType(38, 0))
        parts.append(F.call_function("div", shifted, by))
        rest = (shifted % by).cast(whole)
    return F.when(by.isNotNull(), F.struct(*(part.alias(f"part{k}") for k, part in enumerate(parts))))


def round_half_away(c, k: int) -> Column:
    """Decimal rounding to ``k`` places, half away from zero, as ``decimal(38, k)``.

    Spark's ``round`` on decimals is HALF_UP on the magnitude, which is half
    away from zero.
    """
    return F.round(_col(c), k).cast(T.DecimalType(38, k))


def round_double(c, k: int) -> Column:
    """Round a double to ``k`` places (HALF_UP on its decimal value), still a double."""
    return F.round(_col(c).cast("double"), k)
