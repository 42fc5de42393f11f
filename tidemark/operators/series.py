"""Window metrics over daily price series.

A daily series has at most one row per asset and day, so a window partitioned
by asset holds at most one row per calendar day of history: the task size is
bounded by the length of the history, not by the size of the tables. All
row-framed metrics share one partitioning and ordering, so Spark evaluates
them after a single exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exact import ratio, round_double, round_half_away


def by_date(key: str = "coin_id", order: str = "price_date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def trailing_rows(n: int, key: str = "coin_id", order: str = "price_date") -> Window:
    """This row and the ``n - 1`` before it."""
    return by_date(key, order).rowsBetween(-(n - 1), 0)


def period_return(price: str = "price_usd", key: str = "coin_id", order: str = "price_date", k: int = 4) -> Column:
    """Percent change from the previous row's price, exact, ``k`` places; NULL on the first row."""
    prev = F.lag(price).over(by_date(key, order))
    return ratio(F.col(price) - prev, prev, k, percent=True)


def moving_average(col: str, n: int, key: str = "coin_id", order: str = "price_date", k: int = 2) -> Column:
    """Mean of the non-NULL values of the trailing ``n`` rows, rounded half away from zero."""
    return round_half_away(F.avg(col).over(trailing_rows(n, key, order)), k)


def moving_deviation(col: str, n: int, key: str = "coin_id", order: str = "price_date", k: int = 2) -> Column:
    """Sample standard deviation over the trailing ``n`` rows, as a double rounded to ``k`` places."""
    return round_double(F.stddev_samp(col).over(trailing_rows(n, key, order)), k)


def price_rank(price: str = "price_usd", key: str = "coin_id") -> Column:
    """Rank of the price within the asset's whole history, highest first; ties share, gaps follow."""
    return F.rank().over(Window.partitionBy(key).orderBy(F.col(price).desc())).cast("long")


def series_high(price: str = "price_usd", key: str = "coin_id") -> Column:
    """The asset's greatest price over all rows of the input."""
    return F.max(price).over(Window.partitionBy(key))


def calendar_frame(days: int, key: str = "coin_id", order: str = "price_date") -> Window:
    """Rows dated within the ``days`` calendar days ending on this row's date."""
    return Window.partitionBy(key).orderBy(F.unix_date(F.col(order))).rangeBetween(-(days - 1), 0)


def rolling_metrics(history: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Per-asset daily metrics on a priced series (see ``plans.models.rolling_metrics``), after the columns ``keep``."""
    return history.select(
        *keep,
        "coin_id",
        "price_date",
        "price_usd",
        "market_cap_usd",
        "volume_usd",
        period_return().alias("daily_return_pct"),
        moving_average("price_usd", 7).alias("price_7d_avg"),
        moving_average("price_usd", 30).alias("price_30d_avg"),
        moving_deviation("price_usd", 7).alias("volatility_7d"),
        moving_deviation("price_usd", 30).alias("volatility_30d"),
        moving_average("volume_usd", 7).alias("volume_7d_avg"),
        price_rank().alias("price_rank_desc"),
    )
