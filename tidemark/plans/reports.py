"""Dashboard and sample report queries, and their display-string versions.

Reports read the models and return small ordered DataFrames. Sorts follow the
warehouse convention that NULL sorts as the largest value (so ascending puts
NULL last), with ``coin_id`` as the tie-breaker so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import display
from tidemark.plans.models import DIRECTION_DOWN, DIRECTION_UP


def market_overview(latest_global_row: DataFrame) -> DataFrame:
    """Header figures from the newest global row."""
    return latest_global_row.select(
        "total_market_cap_usd", "btc_dominance_pct", "eth_dominance_pct", "market_cap_change_pct_24h", "extracted_at"
    )


def performance_table(performance: DataFrame) -> DataFrame:
    """Every asset's performance row, by market-cap rank."""
    return performance.select(
        F.col("market_cap_rank").alias("rank"),
        F.col("coin_name").alias("name"),
        F.col("coin_symbol").alias("symbol"),
        "price_usd",
        F.col("price_change_pct_24h").alias("change_24h"),
        "market_cap_usd",
        F.col("volume_24h_usd").alias("volume_24h"),
        F.col("volatility_pct_24h").alias("volatility"),
        "pct_of_ath",
        F.col("coin_market_dominance_pct").alias("dominance"),
        "coin_id",
    ).orderBy(F.col("rank").asc_nulls_last(), F.col("coin_id").asc())


def available_assets(history_mart: DataFrame) -> DataFrame:
    """Distinct (name, id) pairs of the history mart, by name; a name selects its first id."""
    return (
        history_mart.select("coin_name", "coin_id")
        .distinct()
        .orderBy(F.col("coin_name").asc_nulls_last(), F.col("coin_id").asc())
    )


def named_asset(latest: DataFrame, clean: DataFrame, coin_name: str | None = None) -> Column:
    """Scalar expression: the smallest id that bears ``coin_name`` (by default the first name) and has priced history."""
    offered = latest.where(F.col("coin_name").isNotNull()).join(clean.select("coin_id"), "coin_id", "left_semi")
    if coin_name is not None:
        offered = offered.where(F.col("coin_name") == F.lit(coin_name))
    return offered.orderBy("coin_name", "coin_id").limit(1).select("coin_id").scalar()


def asset_series(history_mart: DataFrame, coin_id, keep: tuple[str, ...] = ()) -> DataFrame:
    """One asset's daily series for a chart, oldest first."""
    return (
        history_mart.where(F.col("coin_id") == F.lit(coin_id))
        .select(*keep, "price_date", "price_usd", "price_7d_avg", "price_30d_avg", "volume_usd", "daily_return_pct", "volatility_7d")
        .orderBy("price_date")
    )


def current_rankings(versions: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` open versions by rank (NULL last), then id."""
    return (
        versions.where(F.col("valid_to").isNull())
        .select(
            F.col("market_cap_rank").alias("rank"),
            F.col("coin_name").alias("name"),
            F.col("coin_symbol").alias("symbol"),
            "price_usd",
            "market_cap_usd",
            F.col("valid_from").alias("tracked_since"),
            "coin_id",
        )
        .orderBy(F.col("rank").asc_nulls_last(), F.col("coin_id").asc())
        .limit(n)
    )


def recent_rank_changes(changes: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` current rank changes."""
    return (
        changes.where(F.col("is_current"))
        .select(
            "changed_at",
            F.col("coin_name").alias("coin"),
            F.col("coin_symbol").alias("symbol"),
            "previous_rank",
            "current_rank",
            "direction",
            "positions_moved",
            "price_at_change",
            "coin_id",
        )
        .orderBy(F.col("changed_at").desc_nulls_first(), F.col("coin_id").asc())
        .limit(n)
    )


def top_performers(performance: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-ranked assets with 24h change, intraday volatility and dominance."""
    return (
        performance.select(
            "coin_id", "coin_name", "price_usd", "market_cap_rank", "price_change_pct_24h",
            "volatility_pct_24h", "coin_market_dominance_pct",
        )
        .orderBy(F.col("market_cap_rank").asc_nulls_last(), F.col("coin_id").asc())
        .limit(n)
    )


def recent_prices(history_mart: DataFrame, coin_id, n: int = 7) -> DataFrame:
    """One asset's last ``n`` days, newest first."""
    return (
        history_mart.where(F.col("coin_id") == F.lit(coin_id))
        .select("coin_name", "price_date", "price_usd", "daily_return_pct", "price_7d_avg", "volatility_7d")
        .orderBy(F.col("price_date").desc())
        .limit(n)
    )


def open_rank_changes(changes: DataFrame) -> DataFrame:
    """All rank-change rows whose version is still open, newest first."""
    return (
        changes.where(F.col("valid_until").isNull())
        .select("coin_id", "coin_name", "previous_rank", "current_rank", "direction", "positions_moved", "changed_at")
        .orderBy(F.col("changed_at").desc_nulls_first(), F.col("coin_id").asc())
    )


def movement_summary(recent: DataFrame) -> DataFrame:
    """Rows shown in the recent-changes list, and how many of them moved up or down."""
    return recent.agg(
        F.count(F.lit(1)).alias("total_changes"),
        F.count_if(F.col("direction") == F.lit(DIRECTION_UP)).alias("moved_up"),
        F.count_if(F.col("direction") == F.lit(DIRECTION_DOWN)).alias("moved_down"),
    )


# --------------------------------------------------------------------------- display strings


def formatted_performance_table(table: DataFrame) -> DataFrame:
    return table.select(
        "rank", "name", "symbol",
        display.dollars(F.col("price_usd")).alias("price_usd"),
        display.signed_percent(F.col("change_24h"), 2).alias("change_24h"),
        display.billions(F.col("market_cap_usd")).alias("market_cap_usd"),
        display.billions(F.col("volume_24h")).alias("volume_24h"),
        display.percent(F.col("volatility"), 2).alias("volatility"),
        display.percent(F.col("pct_of_ath"), 1).alias("pct_of_ath"),
        display.percent(F.col("dominance"), 2).alias("dominance"),
        "coin_id",
    )


def formatted_rank_changes(recent: DataFrame) -> DataFrame:
    return recent.select(
        display.minute_text(F.col("changed_at")).alias("changed_at"),
        "coin", "symbol", "previous_rank", "current_rank", "direction", "positions_moved",
        display.dollars(F.col("price_at_change")).alias("price_at_change"),
        "coin_id",
    )


def formatted_market_overview(overview: DataFrame) -> DataFrame:
    return overview.select(
        display.trillions(F.col("total_market_cap_usd")).alias("total_market_cap"),
        display.percent(F.col("btc_dominance_pct"), 1).alias("btc_dominance"),
        display.percent(F.col("eth_dominance_pct"), 1).alias("eth_dominance"),
        display.percent(F.col("market_cap_change_pct_24h"), 2).alias("change_24h"),
    )


def formatted_current_rankings(rankings: DataFrame) -> DataFrame:
    return rankings.select(
        "rank", "name", "symbol",
        display.dollars(F.col("price_usd")).alias("price_usd"),
        display.billions(F.col("market_cap_usd")).alias("market_cap_usd"),
        display.day_text(F.col("tracked_since")).alias("tracked_since"),
        "coin_id",
    )
