"""Runnable jobs: each takes a SparkSession and a table root folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the stored
tables (``coin_markets``, ``global_stats``, ``price_history``, ``rank_versions``,
``landed_payloads``) under their fixed schemas from ``root`` and compose the
models, reports and diagnostics. Only counts, times and rule results come to the driver.

Jobs with an ``out_root`` keep their result as a table there and return it as
stored; without one they use a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import purge_before, replay_snapshots, retention_cutoff, scd2_snapshot
from tidemark.operators.latest import latest_per_key, newest_market_order
from tidemark.plans import analytics, diagnostics, ingest, models, polls, reports
from tidemark.plans.refresh import Warehouse
from tidemark.sources import payloads
from tidemark.sources.store import join_path, materialize, new_folder, replaced
from tidemark.sources.tables import Tables, raw_scan as _raw_scan, table_path

#: retention of the two poll logs, in days, and the fixed clock the purge job uses by default
RETENTION_DAYS = 90
PURGE_NOW = datetime(2026, 10, 15)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --------------------------------------------------------------------------- shared model chains


def _latest(t: Tables) -> DataFrame:
    return models.latest_markets(t.coin_markets)


def _global(t: Tables) -> DataFrame:
    return models.latest_global(t.global_stats)


def _metrics(t: Tables) -> DataFrame:
    return models.rolling_metrics(models.clean_history(t.price_history))


def _performance(t: Tables) -> DataFrame:
    return models.asset_performance(models.price_analysis(_latest(t)), _global(t))


def _history_mart(t: Tables) -> DataFrame:
    return models.price_history_mart(_metrics(t), _latest(t))


def _rank_changes(t: Tables) -> DataFrame:
    return models.rank_changes(t.rank_versions)


def most_polled_asset(coin_markets: DataFrame):
    """Scalar expression: the id with the most poll-log rows (smallest id on a tie)."""
    top = (
        coin_markets.where(F.col("id").isNotNull())
        .groupBy("id")
        .count()
        .orderBy(F.col("count").desc(), F.col("id").asc())
        .limit(1)
        .select("id")
    )
    return top.scalar()


# --------------------------------------------------------------------------- sources


def raw_scan(spark: SparkSession, root: str) -> DataFrame:
    """The market poll log read under its fixed schema (empty when not yet written)."""
    return _raw_scan(spark, root, "coin_markets")


def decode_markets(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_markets(_t(spark, root).landed_payloads)


def decode_global(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_global(_t(spark, root).landed_payloads)


def decode_history(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_history(_t(spark, root).landed_payloads)


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.quarantine(_t(spark, root).landed_payloads)


def _out(spark: SparkSession, out_root: str | None) -> str:
    return out_root or new_folder(spark, "tidemark-tables")


def ingest_market_polls(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The market log after the landed polls have been appended to it; rejected payloads are stored beside it."""
    t = _t(spark, root)
    return ingest.load_polls(_out(spark, out_root), "markets", t.coin_markets, t.landed_payloads)


def ingest_global_polls(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The global log after the landed polls have been appended to it; rejected payloads are stored beside it."""
    t = _t(spark, root)
    return ingest.load_polls(_out(spark, out_root), "global", t.global_stats, t.landed_payloads)


def ingest_price_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The price history with the landed points merged in, as stored; rejected payloads are stored beside it."""
    t = _t(spark, root)
    return ingest.load_price_history(_out(spark, out_root), t.price_history, t.landed_payloads)


def late_payloads(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ingest.late_payloads(t.landed_payloads, t.coin_markets, t.global_stats)


def purge_expired_polls(spark: SparkSession, root: str, now: datetime = PURGE_NOW, days: int = RETENTION_DAYS) -> DataFrame:
    """The market log as the retention at ``now`` leaves it (see ``purge_tables`` to rewrite both logs)."""
    return purge_before(_t(spark, root).coin_markets, retention_cutoff(now, days))


def purge_tables(spark: SparkSession, root: str, out_root: str, now: datetime = PURGE_NOW, days: int = RETENTION_DAYS) -> DataFrame:
    """Rewrite both poll logs of ``root`` into ``out_root`` without rows older than ``now - days``.

    Price history and the rank dimension are never purged. Parquet cannot be
    overwritten while it is read, so the purged logs go to a new root; purging
    that root again with the same ``now`` changes nothing. Returns the purged
    market log as stored.
    """
    if out_root.rstrip("/") == root.rstrip("/"):
        raise ValueError("write the purged tables to a new root")
    t = _t(spark, root)
    cutoff = retention_cutoff(now, days)
    for name, log in (("coin_markets", t.coin_markets), ("global_stats", t.global_stats)):
        purge_before(log, cutoff).write.mode("overwrite").parquet(table_path(out_root, name))
    return _t(spark, out_root).coin_markets


# --------------------------------------------------------------------------- relational basics


def history_universe(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return analytics.history_universe(_t(spark, root).coin_markets, n)


def top_by_market_cap(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return analytics.top_by_market_cap(_t(spark, root).coin_markets, n)


def dedupe_market_log(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).coin_markets.distinct()


# --------------------------------------------------------------------------- models


def latest_markets(spark: SparkSession, root: str) -> DataFrame:
    return _latest(_t(spark, root))


def latest_global(spark: SparkSession, root: str) -> DataFrame:
    return _global(_t(spark, root))


def clean_history(spark: SparkSession, root: str) -> DataFrame:
    return models.clean_history(_t(spark, root).price_history)


def price_analysis(spark: SparkSession, root: str) -> DataFrame:
    return models.price_analysis(_latest(_t(spark, root)))


def rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(_t(spark, root))


def asset_performance(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The stored performance table, replaced in full."""
    return replaced(_performance(_t(spark, root)), join_path(_out(spark, out_root), "asset_performance"))


def price_history_mart(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The stored history mart, replaced in full.

    The series are dealt out by ranges of assets before their windows, so the files' statistics show which few of them a
    lookup of one asset has to read.
    """
    t = _t(spark, root)
    history = t.price_history.repartitionByRange("coin_id")
    mart = models.price_history_mart(models.rolling_metrics(models.clean_history(history)), _latest(t))
    return replaced(mart, join_path(_out(spark, out_root), "price_history_mart"))


def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return _rank_changes(_t(spark, root))


def snapshot_rank_versions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The stored rank dimension after a snapshot of the latest market state at the log's newest poll time."""
    t = _t(spark, root)
    log = t.coin_markets
    current = latest_per_key(log, "id", newest_market_order())
    batch_ts = log.agg(F.max("extracted_at")).scalar()
    return replaced(scd2_snapshot(t.rank_versions, current, batch_ts), join_path(_out(spark, out_root), "rank_versions"))


def rebuild_rank_versions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return replay_snapshots(t.rank_versions, t.coin_markets)


def rank_changes_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Rank changes over the dimension rebuilt from the whole log (written once, then read by the changes)."""
    t = _t(spark, root)
    return models.rank_changes(materialize(replay_snapshots(t.rank_versions, t.coin_markets)))


# --------------------------------------------------------------------------- reports


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.market_overview(_global(_t(spark, root)))


def performance_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.performance_table(_performance(_t(spark, root)))


def available_assets(spark: SparkSession, root: str) -> DataFrame:
    return reports.available_assets(_history_mart(_t(spark, root)))


def asset_series(spark: SparkSession, root: str, coin_id=None) -> DataFrame:
    t = _t(spark, root)
    return reports.asset_series(_history_mart(t), coin_id if coin_id is not None else most_polled_asset(t.coin_markets))


def asset_series_by_name(spark: SparkSession, root: str, coin_name: str | None = None) -> DataFrame:
    """The chart series of the asset with exactly this name, by default the first name on offer."""
    t = _t(spark, root)
    coin_id = reports.named_asset(_latest(t), models.clean_history(t.price_history), coin_name)
    return reports.asset_series(_history_mart(t), coin_id, ("coin_name", "coin_id"))


def current_rankings(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return reports.current_rankings(_t(spark, root).rank_versions, n)


def recent_rank_changes(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return reports.recent_rank_changes(_rank_changes(_t(spark, root)), n)


def top_performers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return reports.top_performers(_performance(_t(spark, root)), n)


def recent_prices(spark: SparkSession, root: str, coin_id=None, n: int = 7) -> DataFrame:
    t = _t(spark, root)
    cid = coin_id if coin_id is not None else most_polled_asset(t.coin_markets)
    return reports.recent_prices(_history_mart(t), cid, n)


def open_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_rank_changes(_rank_changes(_t(spark, root)))


def movement_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.movement_summary(reports.recent_rank_changes(_rank_changes(_t(spark, root))))


def formatted_performance_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.formatted_performance_table(performance_table(spark, root))


def formatted_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.formatted_rank_changes(recent_rank_changes(spark, root))


def formatted_market_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.formatted_market_overview(market_overview(spark, root))


def formatted_current_rankings(spark: SparkSession, root: str) -> DataFrame:
    return reports.formatted_current_rankings(current_rankings(spark, root))


# --------------------------------------------------------------------------- quality


def quality_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the models, then check them as stored.

    The report is stored too, and the table ``quality_run`` beside it says whether the run has failed, which it has when
    any rule fails.
    """
    t, out = _t(spark, root), _out(spark, out_root)

    seen, tables = {}, {}

    def stored(name: str, df: DataFrame) -> DataFrame:
        df, seen[name] = diagnostics.counted_failures(df, name)
        tables[name] = replaced(df, join_path(out, name))
        return tables[name]

    latest, context = stored("latest_markets", _latest(t)), stored("latest_global", _global(t))
    clean = stored("clean_history", models.clean_history(t.price_history))
    stored("asset_performance", models.asset_performance(models.price_analysis(latest), context))
    stored("price_history_mart", models.price_history_mart(models.rolling_metrics(clean), latest))
    stored("rank_changes", _rank_changes(t))
    report = replaced(diagnostics.observed_report(spark, seen, tables), join_path(out, "quality_report"))
    replaced(spark.range(1).select(diagnostics.run_failed(report).alias("failed")), join_path(out, "quality_run"))
    return report


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.null_violations(_latest(_t(spark, root)))


def duplicate_poll_rows(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.duplicate_poll_rows(_t(spark, root).coin_markets)


def rank_collisions_latest(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.rank_collisions(_latest(_t(spark, root)))


def version_integrity(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.version_integrity(_t(spark, root).rank_versions)


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.history_gaps(_t(spark, root).price_history)


def stale_assets(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.stale_assets(_t(spark, root).coin_markets)


def poll_inventory(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.poll_inventory(_t(spark, root).coin_markets)


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return diagnostics.history_coverage(t.coin_markets, t.price_history)


# --------------------------------------------------------------------------- whole polls and backfills


def page_spells(spark: SparkSession, root: str) -> DataFrame:
    return polls.page_spells(_t(spark, root).coin_markets)


def price_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return polls.price_reconciliation(t.coin_markets, t.price_history)


def performance_by_day(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return polls.performance_by_day(t.coin_markets, t.global_stats)


def refresh_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return polls.refresh_ledger(t.landed_payloads, t.coin_markets, t.rank_versions)


def refresh_checks(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every landed poll applied as a refresh of its own; the declared checks after each, and whether it failed any."""
    t = _t(spark, root)
    start = {name: getattr(t, name) for name in ("coin_markets", "global_stats", "price_history", "rank_versions")}
    return Warehouse(spark, _out(spark, out_root), start).refresh(t.landed_payloads, 0)


def history_mart_drift(spark: SparkSession, root: str) -> DataFrame:
    return polls.history_mart_drift(models.clean_history(_t(spark, root).price_history))


# --------------------------------------------------------------------------- analytics


def daily_market_close(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_market_close(_t(spark, root).coin_markets)


def asset_presence(spark: SparkSession, root: str) -> DataFrame:
    return analytics.asset_presence(_t(spark, root).coin_markets)


def poll_returns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.poll_returns(_t(spark, root).coin_markets)


def calendar_rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    return analytics.calendar_rolling_metrics(models.clean_history(_t(spark, root).price_history))


def return_volatility(spark: SparkSession, root: str) -> DataFrame:
    return analytics.return_volatility(models.clean_history(_t(spark, root).price_history))


def rolling_90d_high(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_high(models.clean_history(_t(spark, root).price_history), 90)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return analytics.max_drawdown(models.clean_history(_t(spark, root).price_history))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.market_breadth(models.clean_history(_t(spark, root).price_history))


def daily_global_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_global_summary(_t(spark, root).global_stats)


def performance_asof_global(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.performance_asof_global(_latest(t), t.global_stats)


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.return_correlation(models.clean_history(t.price_history), t.coin_markets)


def rank_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rank_change_counts(_rank_changes(_t(spark, root)))


def versions_as_of(spark: SparkSession, root: str, at: datetime = datetime(2026, 4, 1)) -> DataFrame:
    return analytics.versions_as_of(_t(spark, root).rank_versions, at)


def history_backfill_universe(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    t = _t(spark, root)
    return analytics.history_backfill_universe(t.coin_markets, t.price_history, n)


def approx_distinct_assets_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_assets_daily(_t(spark, root).coin_markets)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_return_quantiles(models.clean_history(_t(spark, root).price_history))


def approx_volume_quantiles_by_poll(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_volume_quantiles_by_poll(_t(spark, root).coin_markets)


def top_movers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return analytics.top_movers(_latest(_t(spark, root)), n)


def dominance_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dominance_trend(_t(spark, root).global_stats)
