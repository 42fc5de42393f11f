"""The warehouse models: staging views, intermediate views and marts.

Each model is a function from DataFrames to a DataFrame. Staging models
conform the raw tables; intermediate models add market ratios and rolling
series metrics; marts join them with global context, asset names and the rank
dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exact import ratio, round_half_away
from tidemark.operators import series
from tidemark.operators.changes import high_water_mark, incremental_merge
from tidemark.operators.latest import latest_overall, latest_per_key, newest_market_order
from tidemark.operators.sequence import week_bucket, with_neighbour

#: poll-log column -> conformed model column, in model order
MARKET_RENAMES = [
    ("id", "coin_id"),
    ("symbol", "coin_symbol"),
    ("name", "coin_name"),
    ("current_price", "price_usd"),
    ("market_cap", "market_cap_usd"),
    ("market_cap_rank", "market_cap_rank"),
    ("total_volume", "volume_24h_usd"),
    ("high_24h", "high_24h_usd"),
    ("low_24h", "low_24h_usd"),
    ("price_change_24h", "price_change_24h_usd"),
    ("price_change_pct_24h", "price_change_pct_24h"),
    ("circulating_supply", "circulating_supply"),
    ("total_supply", "total_supply"),
    ("ath", "all_time_high_usd"),
    ("ath_date", "all_time_high_date"),
    ("last_updated", "last_updated_at"),
    ("extracted_at", "extracted_at"),
]

GLOBAL_RENAMES = [
    ("active_cryptocurrencies", "active_cryptocurrencies"),
    ("total_market_cap_usd", "total_market_cap_usd"),
    ("total_volume_usd", "total_volume_usd"),
    ("btc_dominance", "btc_dominance_pct"),
    ("eth_dominance", "eth_dominance_pct"),
    ("market_cap_change_pct_24h", "market_cap_change_pct_24h"),
    ("extracted_at", "extracted_at"),
]

#: rank-movement labels: rank number fell, rose, or neither (the arrow is U+27A1 U+FE0F)
DIRECTION_UP = "\U0001F4C8 UP"
DIRECTION_DOWN = "\U0001F4C9 DOWN"
DIRECTION_UNCHANGED = "➡️ UNCHANGED"
DIRECTIONS = (DIRECTION_UP, DIRECTION_DOWN, DIRECTION_UNCHANGED)


def conform(df: DataFrame, renames, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model columns of a raw table, after the columns ``keep`` as they are."""
    return df.select(*keep, *[F.col(src).alias(dst) for src, dst in renames])


# --------------------------------------------------------------------------- staging


def latest_markets(coin_markets: DataFrame) -> DataFrame:
    """Newest poll-log row per asset, conformed. Assets that left the page keep their last row."""
    return conform(latest_per_key(coin_markets, "id", newest_market_order()), MARKET_RENAMES)


def latest_global(global_stats: DataFrame) -> DataFrame:
    """The newest global row (NULL time counts as newest), conformed; empty for an empty log."""
    return conform(latest_overall(global_stats, [F.col("extracted_at").desc_nulls_first()]), GLOBAL_RENAMES)


def clean_history(price_history: DataFrame) -> DataFrame:
    """Daily history rows that carry a price."""
    return price_history.where(F.col("price_usd").isNotNull()).select(
        "coin_id", "price_date", "price_usd", "market_cap_usd", "volume_usd", "extracted_at"
    )


# --------------------------------------------------------------------------- intermediate


def price_analysis(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Market ratios on the latest state: 24h range, intraday volatility, share of ATH, turnover."""
    high, low = F.col("high_24h_usd"), F.col("low_24h_usd")
    return latest.select(
        *keep, "coin_id", "coin_symbol", "coin_name", "price_usd", "market_cap_usd", "market_cap_rank",
        "volume_24h_usd", "high_24h_usd", "low_24h_usd", "price_change_pct_24h", "all_time_high_usd",
        round_half_away(high - low, 2).alias("price_range_24h"),
        ratio(high - low, low, 2, percent=True).alias("volatility_pct_24h"),
        ratio("price_usd", "all_time_high_usd", 2, percent=True).alias("pct_of_ath"),
        ratio("volume_24h_usd", "market_cap_usd", 4).alias("volume_to_mcap_ratio"),
        "extracted_at",
    )


def rolling_metrics(clean: DataFrame) -> DataFrame:
    """Per-asset return, 7/30-row averages and price deviation, volume average and price rank."""
    return series.rolling_metrics(clean)


# --------------------------------------------------------------------------- marts


def global_context(latest_global_row: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The market-wide figures that stand beside every asset."""
    return latest_global_row.select(
        *keep, "total_market_cap_usd", "btc_dominance_pct", F.col("market_cap_change_pct_24h").alias("global_mcap_change_pct_24h"),
    )


def with_market_share(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The performance columns of ratios that have been joined with their global context."""
    return joined.select(
        *keep, "coin_id", "coin_symbol", "coin_name", "price_usd", "market_cap_usd", "market_cap_rank",
        "volume_24h_usd", "price_change_pct_24h", "price_range_24h", "volatility_pct_24h", "pct_of_ath",
        "volume_to_mcap_ratio", "total_market_cap_usd", "btc_dominance_pct", "global_mcap_change_pct_24h",
        ratio("market_cap_usd", "total_market_cap_usd", 4, percent=True).alias("coin_market_dominance_pct"),
        "extracted_at",
    )


def asset_performance(analysis: DataFrame, latest_global_row: DataFrame) -> DataFrame:
    """Latest ratios with the newest global row and each asset's share of the whole market.

    The global side is a ``limit(1)``, so broadcasting it is always safe; no
    global row gives no output.
    """
    return with_market_share(analysis.crossJoin(F.broadcast(global_context(latest_global_row))))


MART_COLUMNS = [
    "coin_id", "coin_symbol", "coin_name", "price_date", "price_usd", "market_cap_usd", "volume_usd",
    "daily_return_pct", "price_7d_avg", "price_30d_avg", "volatility_7d", "volatility_30d", "volume_7d_avg",
    "price_rank_desc", "is_90d_high", "pct_from_90d_high", "pct_of_ath",
]


def finished_history_mart(metrics: DataFrame, latest: DataFrame) -> DataFrame:
    """Mart rows of ``metrics``; the high for the distance column is taken over these rows."""
    attrs = latest.select("coin_id", "coin_symbol", "coin_name", "all_time_high_usd")
    high = series.series_high()
    return (
        metrics.join(attrs, "coin_id", "left")
        .withColumn("is_90d_high", F.coalesce(F.col("price_rank_desc") == 1, F.lit(False)))
        .withColumn("pct_from_90d_high", ratio(F.col("price_usd") - high, high, 2, percent=True))
        .withColumn("pct_of_ath", ratio("price_usd", "all_time_high_usd", 2, percent=True))
        .select(*MART_COLUMNS)
    )


def price_history_mart(metrics: DataFrame, latest: DataFrame) -> DataFrame:
    """Full build of the daily history mart: metrics, asset names, high flag, distance from high and ATH."""
    return finished_history_mart(metrics, latest)


def price_history_incremental(target: DataFrame, metrics: DataFrame, latest: DataFrame) -> DataFrame:
    """Incremental history mart run.

    Metrics are computed over the whole series, then only dates after the
    target's greatest date (one bound for all assets) are kept, finished and
    merged by ``(coin_id, price_date)``. The high for the distance column is
    taken over the kept rows only, and older target rows are never revised.
    An empty target is a first build.
    """
    return incremental_merge(target, price_history_increment(target, metrics, latest), ["coin_id", "price_date"])


def price_history_increment(target: DataFrame, metrics: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows an incremental history mart run merges: dates after the target's greatest date."""
    hwm = high_water_mark(target, "price_date")
    new = metrics.where(hwm.isNull() | (F.col("price_date") > hwm))
    return finished_history_mart(new, latest)


RANK_CHANGE_COLUMNS = [
    "coin_id", "coin_name", "coin_symbol", "current_rank", "previous_rank", "rank_change", "direction",
    "positions_moved", "price_at_change", "market_cap_at_change", "changed_at", "valid_until", "is_current",
]


def direction(cur, prev):
    return (
        F.when(cur < prev, F.lit(DIRECTION_UP))
        .when(cur > prev, F.lit(DIRECTION_DOWN))
        .otherwise(F.lit(DIRECTION_UNCHANGED))
    )


def rank_changes(versions: DataFrame) -> DataFrame:
    """Rank movement between each version and the asset's preceding version.

    Versions without a preceding rank (first versions, versions after a NULL
    rank) drop out; unchanged ranks stay. The preceding version comes from
    ``with_neighbour``, so an asset with very many versions does not load one
    task.
    """
    return rank_movements(with_previous_rank(versions))


def with_previous_rank(versions: DataFrame) -> DataFrame:
    """``versions`` with the rank of each asset's preceding version as ``previous_rank``."""
    v = versions.where(F.col("coin_id").isNotNull() & F.col("valid_from").isNotNull())
    v = with_neighbour(v, ["coin_id"], ["valid_from"], ["market_cap_rank"], "_prev", week_bucket("valid_from"))
    return v.select(*versions.columns, F.col("_prev.market_cap_rank").alias("previous_rank"))


def rank_movements(versions: DataFrame) -> DataFrame:
    """The rank-change rows of versions that know their ``previous_rank``."""
    cur, prev = F.col("market_cap_rank"), F.col("previous_rank")
    return (
        versions.where(prev.isNotNull())
        .select(
            "coin_id", "coin_name", "coin_symbol",
            cur.alias("current_rank"),
            prev.alias("previous_rank"),
            (cur - prev).alias("rank_change"),
            direction(cur, prev).alias("direction"),
            F.abs(cur - prev).alias("positions_moved"),
            F.col("price_usd").alias("price_at_change"),
            F.col("market_cap_usd").alias("market_cap_at_change"),
            F.col("valid_from").alias("changed_at"),
            F.col("valid_to").alias("valid_until"),
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def rank_changes_incremental(target: DataFrame, versions: DataFrame) -> DataFrame:
    """Incremental rank-change run: rows newer than the target's greatest ``changed_at``, and rows
    that are still current in the target, are recomputed and merged by ``(coin_id, changed_at)``.
    An empty target is a first build."""
    return incremental_merge(target, rank_changes_increment(target, versions), ["coin_id", "changed_at"])


def rank_changes_increment(target: DataFrame, versions: DataFrame) -> DataFrame:
    """The rows an incremental rank-change run merges: newer than the target's greatest
    ``changed_at``, or still current in the target."""
    full = rank_changes(versions)
    hwm = high_water_mark(target, "changed_at")
    open_keys = target.where(F.col("is_current")).select("coin_id", "changed_at").distinct()
    flagged = full.join(open_keys.withColumn("_open", F.lit(True)), ["coin_id", "changed_at"], "left")
    return flagged.where(hwm.isNull() | (F.col("changed_at") > hwm) | F.col("_open").isNotNull()).drop("_open")
