"""Open, high, low and close prices per asset and period, built up from polls to hours, days and weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import day_of


def hour_of(ts: Column) -> Column:
    """The wall-clock hour in which a time lies, in any session zone."""
    return day_of(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def week_of(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def poll_prices(rows: DataFrame) -> DataFrame:
    """What each poll says about an asset's price: one row per ``coin_id`` and ``extracted_at``.

    ``quote`` is the newest price of the poll, with when the source updated it; ``high`` and ``low`` cover all its rows.
    """
    priced = rows.where(F.col("current_price").isNotNull() & F.col("extracted_at").isNotNull() & F.col("id").isNotNull())
    return priced.groupBy(F.col("id").alias("coin_id"), "extracted_at").agg(
        F.max(F.struct("last_updated", F.col("current_price").alias("price"))).alias("quote"),
        F.max("current_price").alias("high"), F.min("current_price").alias("low"),
    )


def hourly_candles(polls: DataFrame) -> DataFrame:
    """Candles of an hour from ``poll_prices``, of which several may be about the same poll."""
    once = polls.groupBy("coin_id", "extracted_at").agg(F.max("quote").alias("quote"), F.max("high").alias("high"), F.min("low").alias("low"))
    return once.groupBy("coin_id", hour_of(F.col("extracted_at")).alias("period_start")).agg(
        F.min_by("quote.price", "extracted_at").alias("open_price"), F.max("high").alias("high_price"), F.min("low").alias("low_price"),
        F.max_by("quote.price", "extracted_at").alias("close_price"), F.count(F.lit(1)).alias("polls"),
    )


def wider_candles(candles: DataFrame, start: Column) -> DataFrame:
    """Candles of a longer period, which begins at ``start``, from those of shorter ones."""
    return candles.groupBy("coin_id", start.cast("timestamp_ntz").alias("period")).agg(
        F.min_by("open_price", "period_start").alias("open_price"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.max_by("close_price", "period_start").alias("close_price"), F.sum("polls").alias("polls"),
    ).withColumnRenamed("period", "period_start")
