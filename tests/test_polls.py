"""Hand-worked cases of the jobs over whole polls, and of what loading and model jobs store. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from tests.conftest import data_dir
from tests.test_payloads import GOOD
from tidemark.plans import analytics, diagnostics, jobs, polls
from tidemark.plans.refresh import Warehouse
from tidemark.sources import schemas


def day(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour)


def markets(spark, rows):
    """Poll-log rows from ``(id, time, price, rank)`` and other columns by name."""
    known = [dict(zip(("id", "extracted_at", "current_price", "market_cap_rank"), r[:4]), symbol="s", **(r[4] if len(r) > 4 else {})) for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in schemas.COIN_MARKETS.fieldNames()) for r in known], schemas.COIN_MARKETS)


def history(spark, rows):
    return spark.createDataFrame([(i, dt.date(2024, 1, d), p, None, None, day(d)) for i, d, p in rows], schemas.PRICE_HISTORY)


def landed(spark, *items):
    """Markets payloads from ``(payload_id, time, price)``."""
    asset = json.loads(GOOD["m"][1])[0]
    bodies = [(k, "markets", None, at, json.dumps([asset | {"id": "a", "symbol": "s", "current_price": price}])) for k, at, price in items]
    return spark.createDataFrame(bodies, schemas.LANDED_PAYLOADS)


def test_a_spell_ends_where_a_full_poll_lacks_the_asset(spark):
    log = markets(spark, [
        ("a", day(1), D(1), 3), ("b", day(1), D(1), 1), ("b", day(1, 18), D(1), 9), ("a", day(2), D(1), 2), ("a", day(2), D(1), 2),
        ("b", day(2), D(1), None), ("b", day(3), D(1), 1), ("c", day(3), D(1), 2), ("a", day(4), D(1), None), ("b", day(4), D(1), 1),
    ])
    got = sorted(tuple(r) for r in polls.page_spells(log).where("coin_id != 'c'").collect())
    assert got == [("a", day(1), day(2), 2, 2, 3, False), ("a", day(4), day(4), 1, None, None, True), ("b", day(1), day(4), 4, 1, 1, True)]


def test_closes_are_set_against_the_history(spark):
    log = markets(spark, [("a", day(1, 1), D(9), 1), ("a", day(1, 5), D(11), 1), ("a", day(1, 6), None, 1), ("a", day(2), D(5), 1), ("x", day(1), D(1), 1)])
    got = sorted(tuple(r) for r in polls.price_reconciliation(log, history(spark, [("a", 1, D(8)), ("a", 3, D(8))])).collect())
    assert got == [("a", dt.date(2024, 1, 1), D(11), D(8), D("37.5000")), ("a", dt.date(2024, 1, 2), D(5), None, None)]


def test_performance_of_a_day_uses_what_was_known_then(spark):
    log = markets(spark, [("a", day(1), D(1), 1), ("a", day(3), D(2), 1, {"market_cap": D(10)}), ("b", day(4), D(3), 2)])
    context = spark.createDataFrame([(1, cap, D(1), D(1), D(1), D(1), at) for cap, at in ((D(40), day(2)), (D(80), day(4)))], schemas.GLOBAL_STATS)
    got = polls.performance_by_day(log, context).select("day", "coin_id", "price_usd", "coin_market_dominance_pct").collect()
    assert sorted(tuple(r) for r in got) == [
        (dt.date(2024, 1, 3), "a", D(2), D("25.0000")), (dt.date(2024, 1, 4), "a", D(2), D("12.5000")), (dt.date(2024, 1, 4), "b", D(3), None),
    ]


def test_a_late_poll_takes_its_place_in_the_ledger(spark):
    log = markets(spark, [("a", day(1), D(1), 1), ("a", day(3), D(1), None)])
    versions = spark.createDataFrame([], schemas.RANK_VERSIONS)
    got = polls.refresh_ledger(landed(spark, ("late", day(2), 7)), log, versions).orderBy("poll_at").collect()
    assert [(r.poll_at, r.landed, r.n_rows, r.new_assets, r.opened, r.closed) for r in got] == [
        (day(1), False, 1, 1, 1, 0), (day(2), True, 1, 0, 1, 1), (day(3), False, 1, 0, 1, 1)]
    assert [r.violations for r in got] == [0, 0, 1] and [r.failed for r in got] == [False, False, True]


def test_drift_of_a_mart_that_grew_by_days(spark):
    clean = history(spark, [("a", 1, D(10)), ("a", 2, D(5)), ("a", 3, D(20)), ("a", 4, D(8))])
    got = polls.history_mart_drift(clean, days=2).first()
    # ranks were 1, 2, 1, 3 and are 2, 4, 1, 3; distances were 0, -50, 0, 0 and are -50, -75, 0, -60
    assert tuple(got) == ("a", 4, 2, 1, 3, 2, D("60.00"))


def test_drift_of_a_long_series_equals_a_count_row_by_row(spark):
    prices = [D((k * 7919) % 1009) for k in range(3000)]
    days = [dt.date(2000, 1, 1) + dt.timedelta(days=k) for k in range(len(prices))]
    clean = spark.createDataFrame([("a", d, p, None, None, day(1)) for d, p in zip(days, prices)], schemas.PRICE_HISTORY)
    first = prices[:-90]
    then = [1 + sum(q > p for q in first) for p in first] + [1 + sum(q > prices[k] for q in prices[:k]) for k in range(len(first), len(prices))]
    now = [1 + sum(q > p for q in prices) for p in prices]
    got = polls.history_mart_drift(clean).first()
    assert (got.stale_ranks, got.max_rank_gap) == (sum(a != b for a, b in zip(then, now)), max(abs(a - b) for a, b in zip(then, now)))


def test_small_variance_still_correlates(spark):
    prices = [100.0]
    for k in range(12):
        prices.append(prices[-1] * (1.5 + (k % 3) * 1e-7))
    rows = [(i, k + 1, D(f"{p * scale:.12f}")) for i, scale in (("a", 1), ("b", 2)) for k, p in enumerate(prices)]
    rows += [("flat", k + 1, D(1)) for k in range(len(prices))]
    got = {(r.coin_a, r.coin_b): r.corr for r in analytics.return_correlation(
        history(spark, rows), markets(spark, [(i, day(1), D(1), 1) for i in ("a", "b", "flat")])).collect()}
    assert got["a", "b"] == pytest.approx(1, abs=1e-3) and got["a", "flat"] is None and len(got) == 3


def test_a_late_poll_closes_no_newer_version(spark, tmp_path):
    start = {n: spark.createDataFrame([], schemas.TABLES[n]) for n in ("coin_markets", "global_stats", "price_history", "rank_versions")}
    warehouse = Warehouse(spark, str(tmp_path), start)
    both = landed(spark, ("second", day(3), 2), ("first", day(1), 1))
    assert {r.refresh_at for r in warehouse.refresh(both, 0).collect()} == {day(1), day(3)}
    assert warehouse.refresh(landed(spark, ("late", day(2), 9)), 1).count() == 0
    assert warehouse.markets.read().count() == 3
    versions = warehouse.rank_versions()
    assert [(r.valid_from, r.valid_to) for r in versions.orderBy("valid_from").collect()] == [(day(1), day(3)), (day(3), None)]
    assert diagnostics.version_integrity(versions).count() == 0


def test_jobs_store_what_they_return(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path)
    report = jobs.quality_report(spark, root, out)
    assert spark.read.parquet(f"{out}/quality_run").first().failed == (report.where("not passed").count() > 0)
    for name in ("asset_performance", "price_history_mart"):
        assert getattr(jobs, name)(spark, root, out).count() == spark.read.parquet(f"{out}/{name}").count() > 0
    jobs.ingest_market_polls(spark, root, out)
    assert spark.read.parquet(f"{out}/coin_markets").count() > 0 and spark.read.parquet(f"{out}/quarantine").count() > 0


def test_series_of_an_asset_chosen_by_name(spark):
    root = data_dir("odd")
    first = jobs.available_assets(spark, root).where("coin_name is not null").first()
    assert {(r.coin_name, r.coin_id) for r in jobs.asset_series_by_name(spark, root).collect()} == {tuple(first)}
    assert jobs.asset_series_by_name(spark, root, "no 'such' name").count() == 0
