"""Properties checked against brute-force or exact versions of the same computation."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions import display
from tidemark.operators.asof import asof_lookup
from tidemark.operators.sequence import week_bucket, with_neighbour
from tidemark.plans import analytics, models
from tidemark.sources import schemas
from tidemark.sources.tables import Tables


def test_with_neighbour_equals_plain_lag_and_lead(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for key, n in (("hot", 400), ("warm", 40), ("one", 1)):
        times = rng.sample(range(0, 3 * 24 * 3600), n)
        rows += [(key, base + dt.timedelta(seconds=s), rng.choice([None, rng.randint(0, 9)])) for s in times]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got_prev = with_neighbour(df, ["k"], ["t"], ["t", "v"], "p", week_bucket("t"))
    got_next = with_neighbour(df, ["k"], ["t"], ["t", "v"], "p", week_bucket("t"), following=True)
    w = Window.partitionBy("k").orderBy("t")
    want_prev = df.withColumn("p", F.lag(F.struct("t", "v")).over(w))
    want_next = df.withColumn("p", F.lead(F.struct("t", "v")).over(w))
    for got, want in ((got_prev, want_prev), (got_next, want_next)):
        assert sorted(got.select("k", "t", "v", "p").collect()) == sorted(want.select("k", "t", "v", "p").collect())


def test_asof_lookup_equals_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    right = [(base + dt.timedelta(minutes=rng.randint(0, 6 * 24 * 60)), rng.randint(0, 100)) for _ in range(60)]
    left = [(i, base + dt.timedelta(minutes=rng.randint(-600, 8 * 24 * 60))) for i in range(80)] + [(999, None)]
    r = spark.createDataFrame(right, "rt timestamp_ntz, val int")
    lhs = spark.createDataFrame(left, "id int, lt timestamp_ntz")
    got = {row.id: (row.g.at if row.g else None) for row in asof_lookup(lhs, "lt", r, "rt", ["val"], "g").collect()}
    for i, lt in left:
        candidates = [t for t, _ in right if lt is not None and t <= lt]
        assert got[i] == (max(candidates) if candidates else None)


def _version_key(row):
    return (row.coin_id, row.valid_from)


def test_display_strings_match_python_formatting(spark):
    values = [1234.5, 0.125, 2.675, -0.004, 0.0, 1142600000000.0, 52.149999, 99999.995, None]
    df = spark.createDataFrame([(D(str(v)) if v is not None else None,) for v in values], "x decimal(27,12)")
    got = df.select(
        display.dollars(F.col("x")).alias("d"),
        display.signed_percent(F.col("x"), 2).alias("s"),
        display.billions(F.col("x")).alias("b"),
        display.percent(F.col("x"), 1).alias("p"),
        display.trillions(F.col("x")).alias("t"),
    ).collect()
    for v, row in zip(values, got):
        if v is None:
            assert tuple(row) == (None,) * 5
            continue
        x = float(D(str(v)))
        assert row.d == f"${x:,.2f}"
        assert row.s == f"{x:+.2f}%"
        assert row.b == f"${x / 1e9:.1f}B"
        assert row.p == f"{x:.1f}%"
        assert row.t == f"${x / 1e12:.2f}T"


def test_minute_text_drops_seconds_in_any_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 59, 999999),)], "t timestamp_ntz")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert df.select(display.minute_text(F.col("t"))).first()[0] == "2026-03-08 02:30"
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# The payload bodies below are made up for the test: valid, cut off, of the wrong shape or missing fields.
_ELEMENT = (
    '{"id": "x", "symbol": "xx", "name": " X Coin ", "current_price": 1.0000000000005, "market_cap": 10, '
    '"market_cap_rank": 3, "total_volume": null, "high_24h": 1.1, "low_24h": 0.9, "price_change_24h": -0.1, '
    '"price_change_percentage_24h": -9.5, "circulating_supply": 10, "total_supply": null, "ath": 2, '
    '"ath_date": "2021-05-01T10:00:00.123Z", "last_updated": "2024-01-01T00:00:01.000Z", "extra": [1, 2]}'
)
_NO_PRICE = _ELEMENT.replace('"current_price": 1.0000000000005, ', "")
_GLOBAL_OK = (
    '{"data": {"active_cryptocurrencies": 5, "total_market_cap": {"usd": 8000, "eur": 1}, "total_volume": {"usd": 10},'
    ' "market_cap_percentage": {"btc": 50.5, "eth": null}, "market_cap_change_percentage_24h_usd": -1.5}}'
)
_GLOBAL_NO_ETH = _GLOBAL_OK.replace(', "eth": null', "")
PAYLOADS = [
    ("m-ok", "markets", None, f"[{_ELEMENT}, {_ELEMENT}]", None),
    ("m-cut", "markets", None, f"[{_ELEMENT}", "bad_json"),
    ("m-object", "markets", None, _ELEMENT, "bad_json"),
    ("m-missing", "markets", None, f"[{_ELEMENT}, {_NO_PRICE}]", "missing_field"),
    ("g-ok", "global", None, _GLOBAL_OK, None),
    ("g-no-eth", "global", None, _GLOBAL_NO_ETH, "missing_field"),
    ("g-array", "global", None, "[1]", "bad_json"),
    ("h-ok", "history", "x", '{"prices": [], "market_caps": [], "total_volumes": []}', None),
    ("h-no-coin", "history", None, '{"prices": [], "market_caps": [], "total_volumes": []}', "missing_field"),
    ("h-no-volumes", "history", "x", '{"prices": [], "market_caps": []}', "missing_field"),
    ("other", "Markets", None, "[]", "unknown_kind"),
]


def _landed(spark):
    ts = dt.datetime(2024, 1, 1, 0, 0, 5)
    return spark.createDataFrame([(p, k, c, ts, b) for p, k, c, b, _ in PAYLOADS], schemas.LANDED_PAYLOADS)


def test_approximate_queries_stay_within_their_error(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    approx = {r.day: r.assets for r in analytics.approx_distinct_assets_daily(t.coin_markets).collect()}
    exact = {
        r.day: r.n
        for r in t.coin_markets.where("extracted_at is not null and id is not null")
        .groupBy(F.to_date("extracted_at").alias("day")).agg(F.count_distinct("id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert math.floor(n * 0.95) <= approx[day] <= math.ceil(n * 1.05)

    clean = models.clean_history(t.price_history)
    q = {r.coin_id: r for r in analytics.approx_return_quantiles(clean).collect()}
    w = Window.partitionBy("coin_id").orderBy("price_date")
    rets = (
        clean.withColumn("prev", F.lag("price_usd").over(w))
        .withColumn("ret", analytics.double_return(F.col("price_usd"), F.col("prev")))
        .where("ret is not null")
        .groupBy("coin_id").agg(F.sort_array(F.collect_list("ret")).alias("r"))
        .collect()
    )
    for row in rets:
        values, n = row.r, len(row.r)
        got = q[row.coin_id]
        assert got.n == n
        for p, v in ((0.05, got.p05), (0.5, got.p50), (0.95, got.p95)):
            exact_pos = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(i - exact_pos) for i in positions) <= 0.01 * n + 1


def test_merging_into_a_dated_table_equals_updating_a_dictionary(spark, tmp_path):
    import datetime as dt
    import random

    from tidemark.sources.store import KeyedTable, month_of

    draw, schema = random.Random(2), "k int, made date, version int, v int"
    days = [None, *(dt.date(2024, 1, 1) + dt.timedelta(days=9 * n) for n in range(15))]
    of_key = {k: draw.choice(days) for k in range(40)}
    start = [(k, of_key[k], 5, -k) for k in range(20)]
    known, path = {r[0]: r for r in start}, str(tmp_path / "t")
    for batch in range(4):
        table = KeyedTable(spark, path, spark.createDataFrame([], schema).schema, ["k"], month_of("made"), [F.desc("version")], spark.createDataFrame(start, schema))
        rows = [(k, of_key[k], draw.randrange(10), batch) for k in draw.sample(range(40), 6 * batch)]
        for r in rows:
            if r[0] not in known or r[2] >= known[r[0]][2]:
                known[r[0]] = r
        for _ in range(2):  # once more, as after a failure
            table.merge(spark.createDataFrame(rows, schema))
        assert sorted(tuple(r) for r in table.read().collect()) == sorted(known.values(), key=lambda r: r[0])

def test_approximate_volume_quantiles_stay_within_their_error(spark):
    t = Tables(spark, data_dir("sf0.01"))
    got = {r.extracted_at: r for r in analytics.approx_volume_quantiles_by_poll(t.coin_markets).collect()}
    exact = (
        t.coin_markets.where("extracted_at is not null and total_volume is not null").distinct()
        .groupBy("extracted_at").agg(F.sort_array(F.collect_list("total_volume")).alias("v"))
        .collect()
    )
    assert len(got) == len(exact)
    for row in exact:
        values, n = row.v, len(row.v)
        g = got[row.extracted_at]
        assert g.n == n
        for p, v in ((0.5, g.vol_p50), (0.9, g.vol_p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(i - math.ceil(p * n)) for i in positions) <= 0.01 * n + 1


def test_results_do_not_depend_on_partitioning_or_session_zone(spark):
    from tidemark.plans import jobs

    root = data_dir("sf0.001")
    names = ["latest_markets", "rolling_metrics", "rank_changes_from_log", "daily_market_close",
             "formatted_rank_changes", "decode_history", "performance_asof_global"]
    base = {n: sorted(map(tuple, getattr(jobs, n)(spark, root).collect()), key=str) for n in names}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        for n in names:
            assert sorted(map(tuple, getattr(jobs, n)(spark, root).collect()), key=str) == base[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
