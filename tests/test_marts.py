"""Incremental runs of the history mart against runs that see everything. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.plans import marts, models
from tidemark.sources import schemas

START = dt.date(2024, 1, 1)


def series(spark, seed: int = 1):
    """Three assets with gaps, days without price, ties and, for one of them, a late start."""
    draw, rows = random.Random(seed), []
    for asset, first in (("a", 0), ("b", 0), ("late", 58)):
        for k in range(first, 64):
            if draw.random() < 0.9:
                price = None if draw.random() < 0.1 else Decimal(draw.randrange(1, 30))
                rows.append((asset, START + dt.timedelta(days=k), price, Decimal(k), draw.choice([None, Decimal(draw.randrange(9))]), dt.datetime(2024, 1, 1) + dt.timedelta(days=k)))
    return spark.createDataFrame(rows, schemas.PRICE_HISTORY)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_later_runs_need_new_days_only_and_equal_runs_over_all(spark, tmp_path):
    history, markets = series(spark).cache(), spark.createDataFrame([], schemas.COIN_MARKETS)
    metrics, latest = models.rolling_metrics(models.clean_history(history)), models.latest_markets(markets)
    expected = None
    for run, (since, until) in enumerate(((0, 45), (45, 46), (46, 60), (60, 64))):
        day = F.datediff("price_date", F.lit(START))
        seen = models.rolling_metrics(models.clean_history(history.where(day < until)))
        full = models.price_history_mart(metrics.limit(0), latest) if expected is None else expected
        expected = spark.createDataFrame(models.price_history_incremental(full, seen, latest).collect(), full.schema)
        # the days before are not even there any more
        stored = marts.run_history_mart(spark, str(tmp_path / "mart"), run, history.where((day >= since) & (day < until)), markets)
        assert rows(stored) == rows(expected)


def test_days_revised_since_the_last_run_count_for_new_days(spark, tmp_path):
    history, markets = series(spark, 2), spark.createDataFrame([], schemas.COIN_MARKETS)
    early = F.col("price_date") < F.lit(START + dt.timedelta(days=50))
    first = marts.run_history_mart(spark, str(tmp_path / "mart"), 0, history.where(early), markets)
    first = spark.createDataFrame(first.collect(), first.schema)
    again = (F.col("coin_id") == "a") & early & (F.dayofmonth("price_date") % 2 == 0)
    revised = history.withColumns({
        "price_usd": F.when(again, F.lit(31).cast(schemas.MONEY)).otherwise(F.col("price_usd")),
        "extracted_at": F.when(again, F.lit(dt.datetime(2024, 4, 1)).cast(schemas.TS)).otherwise(F.col("extracted_at")),
    })
    expected = models.price_history_incremental(first, models.rolling_metrics(models.clean_history(revised)), models.latest_markets(markets))
    assert rows(marts.run_history_mart(spark, str(tmp_path / "mart"), 1, revised, markets)) == rows(expected)
