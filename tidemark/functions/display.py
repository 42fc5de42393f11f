"""Display strings for report columns.

Numbers are converted to double and printed correctly rounded from that double
(ties of the exact binary value go to even), as a Python f-string would print
them; NULL stays NULL. Times are printed from their wall-clock text, so the
session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fixed(x: Column, places: int) -> Column:
    """Fixed-point text without grouping separators."""
    pattern = "0" if places == 0 else "0." + "0" * places
    return F.call_function("format_number", x.cast("double"), F.lit(pattern))


def dollars(x: Column, places: int = 2) -> Column:
    """'$1,234.50': thousands separators, ``places`` decimals."""
    return F.concat(F.lit("$"), F.format_number(x.cast("double"), places))


def billions(x: Column) -> Column:
    """'$1142.6B': the value over 1e9 to one place, no separators."""
    return F.concat(F.lit("$"), _fixed(x.cast("double") / F.lit(1e9), 1), F.lit("B"))


def trillions(x: Column) -> Column:
    """'$2.35T': the value over 1e12 to two places."""
    return F.concat(F.lit("$"), _fixed(x.cast("double") / F.lit(1e12), 2), F.lit("T"))


def percent(x: Column, places: int) -> Column:
    """'52.1%': ``places`` decimals and a percent sign, no plus sign."""
    return F.concat(_fixed(x, places), F.lit("%"))


def signed_percent(x: Column, places: int) -> Column:
    """'+1.25%' / '-0.40%': explicit sign (a tiny negative keeps its '-')."""
    d = x.cast("double")
    body = _fixed(d, places)
    return F.concat(F.when(d < 0, body).otherwise(F.concat(F.lit("+"), body)), F.lit("%"))


def minute_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm' of a wall-clock timestamp; seconds are dropped, not rounded."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 16)


def day_text(ts: Column) -> Column:
    """'yyyy-MM-dd' of a wall-clock timestamp."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 10)
