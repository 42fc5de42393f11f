"""Hand-worked cases: small inputs whose expected values were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from tidemark.plans import models
from tidemark.sources import schemas


def _markets(spark, rows):
    """Poll-log rows from dicts; unspecified columns are NULL."""
    names = schemas.COIN_MARKETS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.COIN_MARKETS)


def _global(spark, cap):
    return spark.createDataFrame(
        [(100, cap, D(1), D(50), D(20), D(1), dt.datetime(2024, 1, 1))], schemas.GLOBAL_STATS
    )


T0 = dt.datetime(2024, 1, 1, 12)


def test_market_ratios(spark):
    rows = [
        dict(id="plain", current_price=D(50), high_24h=D(55), low_24h=D(44), ath=D(200), market_cap=D(1000), total_volume=D(125), extracted_at=T0),
        dict(id="zeros", current_price=D(1), high_24h=D(2), low_24h=D(0), ath=D(0), market_cap=D(0), total_volume=D(5), extracted_at=T0),
        dict(id="tiny", current_price=D("0.000012"), high_24h=D("0.000013"), low_24h=D("0.00001"), ath=D("0.00008"),
             market_cap=D(1), total_volume=D("0.00005"), extracted_at=T0),
    ]
    latest = models.latest_markets(_markets(spark, rows))
    perf = models.asset_performance(models.price_analysis(latest), models.latest_global(_global(spark, D(8000))))
    got = {
        r.coin_id: (r.price_range_24h, r.volatility_pct_24h, r.pct_of_ath, r.volume_to_mcap_ratio, r.coin_market_dominance_pct)
        for r in perf.collect()
    }
    assert got["plain"] == (D("11.00"), D("25.00"), D("25.00"), D("0.1250"), D("12.5000"))
    assert got["zeros"] == (D("2.00"), None, None, None, D("0.0000"))
    assert got["tiny"] == (D("0.00"), D("30.00"), D("15.00"), D("0.0001"), D("0.0125"))
    empty_global = spark.createDataFrame([], schemas.GLOBAL_STATS)
    assert models.asset_performance(models.price_analysis(latest), models.latest_global(empty_global)).count() == 0


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    from tidemark.functions.exact import ratio

    df = spark.createDataFrame(
        [(D("1"), D("8")), (D("-1"), D("8")), (D("0.004999999999"), D("1")), (D("5"), D("0")), (None, D("1"))],
        "n decimal(27,12), d decimal(27,12)",
    )
    got = [r[0] for r in df.select(ratio("n", "d", 2)).collect()]
    assert got == [D("0.13"), D("-0.13"), D("0.00"), None, None]


def _history(spark, rows):
    return spark.createDataFrame(
        [(r[0], r[1], r[2], None, None, dt.datetime(2024, 2, 1)) for r in rows], schemas.PRICE_HISTORY
    )


SERIES = [
    ("a", dt.date(2024, 1, 1), D(100)),
    ("a", dt.date(2024, 1, 2), D(110)),
    ("a", dt.date(2024, 1, 3), D(99)),
    ("a", dt.date(2024, 1, 4), None),
    ("a", dt.date(2024, 1, 5), D(110)),
    ("a", dt.date(2024, 1, 6), D(88)),
]


def test_series_metrics(spark):
    hist = _history(spark, SERIES)
    latest = spark.createDataFrame([], models.latest_markets(spark.createDataFrame([], schemas.COIN_MARKETS)).schema)
    mart = models.price_history_mart(models.rolling_metrics(models.clean_history(hist)), latest)
    got = [
        (r.price_date.day, r.daily_return_pct, r.price_7d_avg, r.volatility_7d, r.price_rank_desc, r.is_90d_high, r.pct_from_90d_high)
        for r in mart.orderBy("price_date").collect()
    ]
    assert got == [
        (1, None, D("100.00"), None, 3, False, D("-9.09")),
        (2, D("10.0000"), D("105.00"), 7.07, 1, True, D("0.00")),
        (3, D("-10.0000"), D("103.00"), 6.08, 4, False, D("-10.00")),
        (5, D("11.1111"), D("104.75"), 6.08, 1, True, D("0.00")),
        (6, D("-20.0000"), D("101.40"), 9.15, 5, False, D("-20.00")),
    ]


def test_incremental_history_keeps_old_rows_and_uses_new_rows_high(spark):
    latest = models.latest_markets(spark.createDataFrame([], schemas.COIN_MARKETS))
    first = _history(spark, SERIES[:5])
    target = models.price_history_mart(models.rolling_metrics(models.clean_history(first)), latest)
    full = _history(spark, SERIES[:4] + [("a", dt.date(2024, 1, 5), D(120)), SERIES[5]])
    merged = models.price_history_incremental(target, models.rolling_metrics(models.clean_history(full)), latest)
    rows = {r.price_date.day: r for r in merged.collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6]
    assert rows[5].price_usd == D(110)  # a corrected price never reaches the stored row
    assert rows[6].pct_from_90d_high == D("0.00")  # the high is taken over the new rows only
    assert rows[6].daily_return_pct == D("-26.6667")  # the return still sees the whole series


def _poll(spark, t, cells, names=None):
    rows = []
    for coin, cell in cells.items():
        rank, price = cell
        rows.append(dict(id=coin, symbol=coin, name=(names or {}).get(coin, coin.upper()), current_price=price,
                         market_cap=D(1000), market_cap_rank=rank, extracted_at=t, last_updated=t))
    return _markets(spark, rows)


POLLS = [
    (dt.datetime(2024, 1, 1, 0, 0), {"a": (1, D(10)), "b": (2, D(5)), "c": (3, D(1))}, None),
    (dt.datetime(2024, 1, 1, 0, 30), {"a": (1, D(10)), "b": (2, D(6))}, {"a": "A renamed"}),
    (dt.datetime(2024, 1, 1, 1, 0), {"a": (2, D(9)), "b": (1, D(12))}, None),
    (dt.datetime(2024, 1, 1, 1, 30), {"a": (2, D(9)), "b": (None, D(12))}, None),
    (dt.datetime(2024, 1, 1, 2, 0), {"a": (2, D(9)), "b": (1, D(12))}, None),
]


def _version_key(row):
    return (row.coin_id, row.valid_from)


def _changes_summary(changes):
    return sorted(
        (r.coin_id, r.changed_at, r.previous_rank, r.current_rank, r.rank_change, r.direction.split(" ")[-1], r.valid_until)
        for r in changes.collect()
    )


HISTORY_BODY = (
    '{"prices": [[1704067200000, 10], [1704153600000, 11], [1704153600000, 12], [1704196800000, 13]],'
    ' "market_caps": [[1704067200000, 100], [1704153600000, 120], [1704240000000, 999]],'
    ' "total_volumes": [[1704067200000, 1], [1704196800000, 3]]}'
)
