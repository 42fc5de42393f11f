"""Rows that arrive late, again or in parts, and streams that stop and go on. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from tidemark.plans import diagnostics, models
from tidemark.sources import schemas
from tidemark.sources.store import DayLog
from tidemark.streaming.candles import price_candles_table, start_price_candles
from tidemark.streaming.retention import start_purge
from tidemark.streaming.state import poll_quality_table, rank_feed_table, rank_versions_table, start_poll_quality, start_rank_changes, start_rank_feed


def test_a_poll_in_several_files_opens_a_version_for_each_asset(spark, tmp_path):
    start = spark.createDataFrame([], schemas.RANK_VERSIONS)
    log, out, checkpoint = (str(tmp_path / name) for name in ("log", "out", "checkpoint"))
    for asset in ("a", "b", "a"):
        row = {f.name: None for f in schemas.COIN_MARKETS.fields} | {"id": asset, "market_cap_rank": 1, "extracted_at": dt.datetime(2024, 1, 2)}
        spark.createDataFrame([tuple(row.values())], schemas.COIN_MARKETS).coalesce(1).write.mode("append").parquet(log)
        start_rank_changes(spark, log, out, checkpoint, start).awaitTermination()
    assert sorted(r.coin_id for r in rank_versions_table(spark, out, start).collect()) == ["a", "b"]


def polled(**values) -> tuple:
    return tuple(({f.name: None for f in schemas.COIN_MARKETS.fields} | values).values())


def plain_candles(rows: list[tuple]) -> set[tuple]:
    names = schemas.COIN_MARKETS.fieldNames()
    periods = defaultdict(list)
    for row in (dict(zip(names, r)) for r in rows):
        time, day = row["extracted_at"], dt.datetime.combine(row["extracted_at"], dt.time())
        if row["current_price"] is not None:
            for width, start in (("1h", time.replace(minute=0, second=0, microsecond=0)), ("1d", day), ("1w", day - dt.timedelta(days=day.weekday()))):
                periods[row["id"], width, start].append((time, row["last_updated"] or dt.datetime.min, row["current_price"]))
    out = set()
    for (asset, width, start), held in periods.items():
        at = {time: max(h for h in held if h[0] == time)[2] for time, _, _ in held}
        prices = [h[2] for h in held]
        out.add((asset, width, start, at[min(at)], max(prices), min(prices), at[max(at)], len(at)))
    return out


def test_candles_of_late_split_and_repeated_rows(spark, tmp_path):
    draw, rows = random.Random(3), []
    for _ in range(150):
        time = dt.datetime(2024, 2, 26) + dt.timedelta(minutes=30 * draw.randrange(900))
        rows.append(polled(
            id=draw.choice("ab"), extracted_at=time, last_updated=draw.choice([None, time, time - dt.timedelta(hours=1)]),
            current_price=draw.choice([None, *map(Decimal, range(1, 6))]),
        ))
    rows += rows[:20] + [polled(id="a", extracted_at=r[-1], current_price=Decimal(9)) for r in rows[:20]]
    draw.shuffle(rows)
    paths = [str(tmp_path / name) for name in ("log", "out", "checkpoint")]
    for k in range(3):
        spark.createDataFrame(rows[k::3], schemas.COIN_MARKETS).coalesce(1).write.mode("append").parquet(paths[0])
        start_price_candles(spark, *paths).awaitTermination()
        found = [tuple(r) for r in price_candles_table(spark, paths[1]).collect()]
        assert len(found) == len({*found}) and {*found} == plain_candles([r for part in range(k + 1) for r in rows[part::3]])


def test_the_clock_of_a_purge_only_moves_forward(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    log = DayLog(spark, str(tmp_path / "logs"), schemas.GLOBAL_STATS)
    times = [start + dt.timedelta(hours=7 * k) for k in range(40)]
    log.append(spark.createDataFrame([(k, None, None, None, None, None, t) for k, t in enumerate(times)], schemas.GLOBAL_STATS), 0)
    newest = None
    for runs in ([3, 5], [4], [9, 9], [0]):  # days after the start, plus one microsecond
        frame = spark.createDataFrame([(start + dt.timedelta(days=2 + d, microseconds=1), 1) for d in runs], schemas.REFRESH_RUNS)
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "runs"))
        start_purge(spark, str(tmp_path / "runs"), [log], str(tmp_path / "out"), str(tmp_path / "checkpoint"), days=2).awaitTermination()
        newest = max([newest, *runs], key=lambda d: -1 if d is None else d)
        cutoff = start + dt.timedelta(days=newest, microseconds=1)
        assert sorted(r.extracted_at for r in log.read().collect()) == [t for t in times if t >= cutoff]


def test_polls_are_counted_as_in_one_batch(spark, tmp_path):
    times = [None, *(dt.datetime(2024, 1, 1) + dt.timedelta(hours=9 * k) for k in range(6))]
    draw = random.Random(5)
    rows = [polled(id=draw.choice("abc"), extracted_at=draw.choice(times), current_price=draw.choice([None, Decimal(1)])) for _ in range(90)]
    paths = [str(tmp_path / name) for name in ("log", "out", "checkpoint")]
    for k in range(3):
        spark.createDataFrame(rows[k::3], schemas.COIN_MARKETS).coalesce(1).write.mode("append").parquet(paths[0])
        start_poll_quality(spark, *paths).awaitTermination()
    expected = diagnostics.poll_inventory(spark.createDataFrame(rows, schemas.COIN_MARKETS))
    assert sorted(map(str, poll_quality_table(spark, paths[1]).collect())) == sorted(map(str, expected.collect()))


def test_a_feed_in_any_order_leads_to_the_same_movements(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    version = lambda asset, rank, since, until: (asset, "s", "n", None, None, rank, None, since, until)
    base = [version("a", 5, day(1), None), version("b", 1, day(1), day(3)), version("b", 2, day(3), None)]
    commits = [
        (*version("a", 5, day(1), day(4)), day(4)), (*version("a", 3, day(4), None), day(4)),
        (*version("a", None, day(2), day(4)), day(9)),  # comes between the two, so the one after it has no preceding rank
        (*version("a", 4, day(2), day(4)), day(10)), (*version("a", 3, day(4), day(6)), day(6)), (*version("a", 7, day(6), None), day(6)),
    ]
    final = [version("a", 5, day(1), day(4)), version("a", 4, day(2), day(4)), version("a", 3, day(4), day(6)), version("a", 7, day(6), None), *base[1:]]
    start = spark.createDataFrame(base, schemas.RANK_VERSIONS)
    expected = sorted(map(str, models.rank_changes(spark.createDataFrame(final, schemas.RANK_VERSIONS)).collect()))
    order = [*range(len(commits))]
    for k in range(2):
        random.Random(k).shuffle(order)
        paths = [str(tmp_path / f"{name}{k}") for name in ("feed", "out", "checkpoint")]
        for some in (order[:3], order[2:]):  # one lands twice
            spark.createDataFrame([commits[c] for c in some], schemas.RANK_VERSION_CHANGES).coalesce(1).write.mode("append").parquet(paths[0])
            start_rank_feed(spark, *paths, start).awaitTermination()
        assert sorted(map(str, rank_feed_table(spark, paths[1], start).collect())) == expected


def test_marks_of_poll_rows_tell_apart_what_the_rows_do(spark):
    time, one = dt.datetime(2024, 1, 1, microsecond=1), Decimal(1)
    rows = [
        polled(id="a", extracted_at=time, name="x"), polled(id="a", extracted_at=time, symbol="x"), polled(id="a", extracted_at=time, name="null"),
        polled(id="a", extracted_at=time, name='x","y'), polled(id="a", extracted_at=time, ath_date=time), polled(id="a", extracted_at=time, ath_date=time.replace(microsecond=2)),
        polled(id="b", extracted_at=time, market_cap=Decimal(0), current_price=one), polled(id="b", extracted_at=time, market_cap=one, market_cap_rank=0), polled(),
    ]
    markets = spark.createDataFrame(rows + rows[:4] + rows[-1:], schemas.COIN_MARKETS)
    marks = diagnostics.poll_row_marks(markets)
    assert marks.select("row").distinct().count() == len(rows)
    found, expected = diagnostics.poll_inventory_from_marks(marks), diagnostics.poll_inventory(markets)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    # what is stored for a row stays small, however wide the row is
    assert [f.dataType.simpleString() for f in marks.schema] == ["timestamp_ntz", "string", "binary", "tinyint", "tinyint", "tinyint"]
