"""Refreshes applied together against refreshes one by one, and what a restart leaves."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tests.conftest import data_dir
from tidemark.plans import models
from tidemark.plans.refresh import build_models, publish_models
from tidemark.sources import schemas
from tidemark.sources.store import DayLog
from tidemark.sources.tables import Tables

START = ("coin_markets", "global_stats", "price_history", "rank_versions")


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple("" if v is None else str(v) for v in r))


def _tables(warehouse):
    return [_rows(df) for df in (warehouse.markets.read(), warehouse.global_log.read(), warehouse.price_history(), warehouse.rank_versions())]


def _reports(warehouse):
    return sorted(tuple(r) for r in warehouse.reports.read().collect())


def test_expired_rows_and_days_leave_storage(spark, tmp_path):
    times = [dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 2, 5), dt.datetime(2024, 1, 2, 7), dt.datetime(2024, 1, 2, 7), dt.datetime(2024, 1, 3), None]
    log = DayLog(spark, str(tmp_path), T.StructType([T.StructField("extracted_at", schemas.TS), T.StructField("n", T.IntegerType())]))
    frame = spark.createDataFrame([(t, k) for k, t in enumerate(times)], log.schema)
    log.append(frame, 0)
    log.append(frame, 1)
    for _ in range(2):
        log.delete_before(dt.datetime(2024, 1, 2, 7))
        assert sorted(r.n for r in log.read().collect()) == [2, 2, 3, 3, 4, 4, 5, 5]
        # each file of the folders, read on its own, holds no expired row
        held = [r for f in tmp_path.rglob("*.parquet") for r in pq.ParquetFile(f).read().to_pylist()]
        assert sorted(r["n"] for r in held) == [2, 2, 3, 3, 4, 4, 5, 5]


def test_publish_round_trip(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    built = build_models(t.coin_markets, t.global_stats, t.price_history, t.rank_versions)
    listing = {r.name: r for r in publish_models(spark, built, str(tmp_path / "marts")).collect()}
    for name in ("asset_performance", "price_history_mart", "rank_changes"):
        stored = spark.read.parquet(listing[name].location)
        assert listing[name].rows == stored.count()
        assert _rows(stored) == _rows(built[name])
    for name in ("latest_markets", "latest_global", "clean_history", "price_analysis", "rolling_metrics"):
        assert listing[name].kind == "view"
        assert _rows(spark.table(name)) == _rows(built[name])


def test_missing_table_reads_empty_with_its_schema(spark, tmp_path):
    from tidemark.sources.tables import raw_scan

    df = raw_scan(spark, str(tmp_path), "coin_markets")
    assert df.count() == 0 and df.schema == schemas.COIN_MARKETS
    assert models.latest_markets(df).count() == 0
