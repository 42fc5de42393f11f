"""Market analytics over the poll logs, the daily series and the rank dimension.

Everything aggregates with partial (map-side) aggregation or windows over a
bounded partition: per asset and day for the daily series, per asset and
week for the poll log (``operators.sequence``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.calendar import day_of
from tidemark.functions.exact import fraction_order, ratio, round_double, round_half_away
from tidemark.operators import series
from tidemark.operators.asof import asof_lookup
from tidemark.operators.latest import MARKET_TIE_BREAK, market_tie_break
from tidemark.operators.sequence import week_bucket, with_neighbour
from tidemark.plans.models import DIRECTION_DOWN, DIRECTION_UNCHANGED, DIRECTION_UP
from tidemark.sources import schemas


def exact_mean(col: str, k: int) -> Column:
    """Mean of the non-NULL values, exact, rounded half away from zero to ``k`` places."""
    total = F.sum(col).cast(T.DecimalType(30, 12))
    return ratio(total, F.count(col).cast(T.DecimalType(20, 0)), k)


# --------------------------------------------------------------------------- poll log


def history_universe(markets: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct ids in binary order: the assets whose history is fetched."""
    return markets.where(F.col("id").isNotNull()).select(F.col("id").alias("coin_id")).distinct().orderBy("coin_id").limit(n)


def top_by_market_cap(markets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest assets by cap in every poll; identical rows count once.

    ``dense_rank`` over the full ordering gives identical rows one position, so
    copies need no separate de-duplication pass over the whole log; the rank
    filter is applied before the shuffle (``WindowGroupLimit``).
    """
    rest = [F.col(c).asc_nulls_last() for c in schemas.COIN_MARKETS.fieldNames() if c not in ("extracted_at", "market_cap", "id", "current_price")]
    order = [F.col("market_cap").desc(), F.col("id").asc(), F.col("current_price").desc_nulls_last(), *rest]
    w = Window.partitionBy("extracted_at").orderBy(*order)
    ranked = (
        markets.where(F.col("extracted_at").isNotNull() & F.col("market_cap").isNotNull())
        .withColumn("pos", F.dense_rank().over(w))
        .where(F.col("pos") <= n)
    )
    return ranked.select("extracted_at", F.col("pos").cast("int").alias("pos"), "id", "market_cap", "current_price").dropDuplicates(
        ["extracted_at", "pos"]
    )


def daily_market_close(markets: DataFrame) -> DataFrame:
    """Closing row per asset and UTC day, with the day's price range and poll count."""
    rows = markets.where(F.col("extracted_at").isNotNull()).withColumn("day", day_of(F.col("extracted_at")))
    close = F.max_by(
        F.struct("current_price", "market_cap", "market_cap_rank"),
        F.struct("extracted_at", "last_updated", *MARKET_TIE_BREAK),
    )
    g = rows.groupBy("id", "day").agg(
        close.alias("c"),
        F.max("current_price").alias("day_high"),
        F.min("current_price").alias("day_low"),
        F.count_distinct("extracted_at").alias("polls"),
    )
    return g.select(
        F.col("id").alias("coin_id"), "day",
        F.col("c.current_price").alias("close_price"),
        F.col("c.market_cap").alias("market_cap"),
        F.col("c.market_cap_rank").alias("market_cap_rank"),
        "day_high", "day_low", "polls",
    )


def asset_presence(markets: DataFrame) -> DataFrame:
    """Per asset: first and last poll, number of polls, best and worst rank, distinct names."""
    return markets.groupBy(F.col("id").alias("coin_id")).agg(
        F.min("extracted_at").alias("first_seen_at"),
        F.max("extracted_at").alias("last_seen_at"),
        F.count_distinct("extracted_at").alias("polls"),
        F.min("market_cap_rank").alias("best_rank"),
        F.max("market_cap_rank").alias("worst_rank"),
        F.count_distinct("name").alias("names"),
    )


def poll_prices(markets: DataFrame) -> DataFrame:
    """One price per asset and poll: the row with the greatest ``last_updated``."""
    w = Window.partitionBy("id", "extracted_at").orderBy(F.col("last_updated").desc_nulls_last(), *market_tie_break())
    return (
        markets.where(F.col("extracted_at").isNotNull() & F.col("id").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("id", "extracted_at", "current_price")
    )


def poll_returns(markets: DataFrame) -> DataFrame:
    """Each asset's return between its consecutive polls (exact, 4 places)."""
    p = with_neighbour(poll_prices(markets), ["id"], ["extracted_at"], ["extracted_at", "current_price"], "_prev", week_bucket("extracted_at"))
    prev_price = F.col("_prev.current_price")
    return p.where(F.col("_prev").isNotNull()).select(
        F.col("id").alias("coin_id"),
        "extracted_at",
        F.col("_prev.extracted_at").alias("prev_extracted_at"),
        F.col("current_price").alias("price"),
        prev_price.alias("prev_price"),
        ratio(F.col("current_price") - prev_price, prev_price, 4, percent=True).alias("return_pct"),
    )


def approx_distinct_assets_daily(markets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct assets per UTC day (about 1% relative error)."""
    rows = markets.where(F.col("extracted_at").isNotNull() & F.col("id").isNotNull())
    return rows.groupBy(day_of(F.col("extracted_at")).alias("day")).agg(
        F.greatest(F.approx_count_distinct("id", rsd), F.lit(1)).cast("long").alias("assets")
    )


def approx_volume_quantiles_by_poll(markets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of 24h volume per poll (identical rows once)."""
    rows = markets.where(F.col("extracted_at").isNotNull() & F.col("total_volume").isNotNull()).distinct()
    q = F.percentile_approx("total_volume", [0.5, 0.9], accuracy)
    g = rows.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "extracted_at", "n",
        F.col("q")[0].cast(schemas.MONEY).alias("vol_p50"),
        F.col("q")[1].cast(schemas.MONEY).alias("vol_p90"),
    )


# --------------------------------------------------------------------------- daily series


def _with_prev_price(clean: DataFrame) -> DataFrame:
    return clean.withColumn("_prev", F.lag("price_usd").over(series.by_date()))


def double_return(price: Column, prev: Column, scale: float = 100.0) -> Column:
    """``scale * (price - prev) / prev`` as a double; NULL when ``prev`` is 0 or NULL."""
    return F.lit(scale) * (price - prev).cast("double") / F.nullif(prev, F.lit(0)).cast("double")


def calendar_rolling_metrics(clean: DataFrame) -> DataFrame:
    """Trailing 7- and 30-calendar-day mean and deviation of price (missing days simply absent)."""
    w7, w30 = series.calendar_frame(7), series.calendar_frame(30)
    return clean.select(
        "coin_id", "price_date", "price_usd",
        round_half_away(F.avg("price_usd").over(w7), 2).alias("avg_7d"),
        round_half_away(F.avg("price_usd").over(w30), 2).alias("avg_30d"),
        round_double(F.stddev_samp("price_usd").over(w7), 2).alias("vol_7d"),
        round_double(F.stddev_samp("price_usd").over(w30), 2).alias("vol_30d"),
        F.count(F.lit(1)).over(w7).alias("rows_7d"),
        F.count(F.lit(1)).over(w30).alias("rows_30d"),
    )


def return_volatility(clean: DataFrame) -> DataFrame:
    """Sample deviation of daily returns over the trailing 7 and 30 rows (unrounded)."""
    r = _with_prev_price(clean).withColumn("daily_return", double_return(F.col("price_usd"), F.col("_prev")))
    return r.select(
        "coin_id", "price_date", "daily_return",
        F.stddev_samp("daily_return").over(series.trailing_rows(7)).alias("ret_vol_7d"),
        F.stddev_samp("daily_return").over(series.trailing_rows(30)).alias("ret_vol_30d"),
    )


def rolling_high(clean: DataFrame, days: int = 90) -> DataFrame:
    """Highest price over a trailing ``days``-day calendar window, and the distance from it."""
    high = F.max("price_usd").over(series.calendar_frame(days))
    r = clean.withColumn("high_90d", high)
    return r.select(
        "coin_id", "price_date", "price_usd", "high_90d",
        (F.col("price_usd") == F.col("high_90d")).alias("is_high"),
        ratio(F.col("price_usd") - F.col("high_90d"), F.col("high_90d"), 2, percent=True).alias("pct_from_high"),
    )


def max_drawdown(clean: DataFrame) -> DataFrame:
    """Deepest fall from a running peak per asset, with the trough and the date its peak was set."""
    running = Window.partitionBy("coin_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    r = clean.withColumn("peak", F.max("price_usd").over(running))
    # doubles find the few rows that can be the deepest; exact order, which is costly, decides between those
    near = r.withColumn("_near", F.col("price_usd").cast("double") / F.nullif(F.col("peak").cast("double"), F.lit(0.0)))
    near = near.withColumn("_least", F.min("_near").over(Window.partitionBy("coin_id"))).where(F.col("_near") <= F.col("_least") * (1 + 1e-12))
    trough = (
        near.withColumn("dd", fraction_order("price_usd", "peak"))
        .groupBy("coin_id")
        .agg(F.min_by(F.struct("price_date", "price_usd", "peak"), F.struct("dd", "price_date")).alias("t"))
        .select(
            "coin_id",
            F.col("t.price_date").alias("trough_date"),
            F.col("t.peak").alias("_peak"),
            ratio(F.col("t.price_usd") - F.col("t.peak"), F.col("t.peak"), 2, percent=True).alias("max_drawdown_pct"),
        )
    )
    peak_day = (
        r.join(trough, "coin_id")
        .where((F.col("price_date") <= F.col("trough_date")) & (F.col("price_usd") == F.col("_peak")))
        .groupBy("coin_id")
        .agg(F.min("price_date").alias("peak_date"))
    )
    assets = clean.select("coin_id").distinct()
    return (
        assets.join(trough, "coin_id", "left")
        .join(peak_day, "coin_id", "left")
        .select("coin_id", "max_drawdown_pct", "peak_date", "trough_date")
    )


def market_breadth(clean: DataFrame) -> DataFrame:
    """Per day, how many assets rose, fell or stayed flat against their previous stored price."""
    r = _with_prev_price(clean).where(F.col("_prev").isNotNull())
    p, q = F.col("price_usd"), F.col("_prev")
    return r.groupBy("price_date").agg(
        F.count_if(p > q).alias("advancers"),
        F.count_if(p < q).alias("decliners"),
        F.count_if(p == q).alias("unchanged"),
        F.count(F.lit(1)).alias("total"),
    )


def approx_return_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each asset's daily returns (n exact)."""
    r = _with_prev_price(clean).withColumn("ret", double_return(F.col("price_usd"), F.col("_prev"))).where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", [0.05, 0.5, 0.95], accuracy)
    g = r.groupBy("coin_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("coin_id", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


# --------------------------------------------------------------------------- global log


def daily_global_summary(global_stats: DataFrame) -> DataFrame:
    """Per UTC day: polls, open/close/low/high of total cap and mean BTC dominance."""
    g = global_stats.where(F.col("extracted_at").isNotNull()).distinct()
    return g.groupBy(day_of(F.col("extracted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.min_by("total_market_cap_usd", "extracted_at").alias("open_cap"),
        F.max_by("total_market_cap_usd", "extracted_at").alias("close_cap"),
        F.min("total_market_cap_usd").alias("min_cap"),
        F.max("total_market_cap_usd").alias("max_cap"),
        exact_mean("btc_dominance", 4).alias("avg_btc_dominance"),
    )


def performance_asof_global(latest: DataFrame, global_stats: DataFrame) -> DataFrame:
    """Each asset's market share against the global row in force at its own extraction time."""
    j = asof_lookup(latest, "extracted_at", global_stats, "extracted_at", ["total_market_cap_usd", "btc_dominance"], "g")
    return j.select(
        "coin_id", "market_cap_usd",
        F.col("extracted_at").alias("asset_extracted_at"),
        F.col("g.at").alias("global_extracted_at"),
        F.col("g.total_market_cap_usd").alias("total_market_cap_usd"),
        F.col("g.btc_dominance").alias("btc_dominance_pct"),
        ratio("market_cap_usd", F.col("g.total_market_cap_usd"), 4, percent=True).alias("coin_market_dominance_pct"),
    )


# --------------------------------------------------------------------------- rank dimension


def rank_change_counts(changes: DataFrame) -> DataFrame:
    """Per asset: rank changes by direction, net movement and the largest move."""
    d = F.col("direction")
    return changes.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(d == F.lit(DIRECTION_UP)).alias("ups"),
        F.count_if(d == F.lit(DIRECTION_DOWN)).alias("downs"),
        F.count_if(d == F.lit(DIRECTION_UNCHANGED)).alias("unchanged"),
        F.coalesce(F.sum("rank_change"), F.lit(0)).cast("long").alias("net_positions"),
        F.max("positions_moved").alias("largest_move"),
    )


def versions_as_of(versions: DataFrame, at: datetime) -> DataFrame:
    """Versions valid at ``at``: started at or before it and not yet ended."""
    t = F.lit(at).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select(
        "coin_id", "coin_name", "market_cap_rank", "price_usd", "market_cap_usd", "valid_from", "valid_to"
    )


# --------------------------------------------------------------------------- history backfill


def history_backfill_universe(markets: DataFrame, history: DataFrame, n: int = 5, days: int = 90) -> DataFrame:
    """For the history assets, the days of the fetch window that still lack a priced row."""
    chosen = history_universe(markets, n)
    as_of = markets.agg(F.max("extracted_at")).scalar()
    end = day_of(as_of)
    window = chosen.select("coin_id", F.explode(F.sequence(F.date_sub(end, days - 1), end)).alias("missing_date"))
    priced = history.where(F.col("price_usd").isNotNull()).select("coin_id", F.col("price_date").alias("missing_date"))
    return window.join(priced, ["coin_id", "missing_date"], "left_anti")


# --------------------------------------------------------------------------- correlation

_CORR_SCHEMA = "coin_a string, coin_b string, n_days long, corr double"


def return_correlation(clean: DataFrame, markets: DataFrame, block_assets: int = 100) -> DataFrame:
    """Pairwise Pearson correlation of daily returns among the assets that appear in the market log.

    Returns are computed with a per-asset window; the correlation matrix is a
    block matrix product: assets are hashed into blocks of about
    ``block_assets``, so that a task's memory stays the same however many
    assets there are, and each block pair computes its pairs' sums from masked
    matrix products in one pandas task. No row per asset pair and date is ever
    materialised. The per-group function is a closure so that it ships to the
    Python workers by value.
    """
    def block_correlations(pdf):
        """Pearson correlations of every asset pair of one block pair, from masked matrix products."""
        import numpy as np
        import pandas as pd

        wide = pdf.pivot_table(index="price_date", columns="coin_id", values="ret", aggfunc="first")
        coins, x = wide.columns.to_numpy(), wide.to_numpy(dtype="float64")
        known = ~np.isnan(x)
        # returns count from each asset's first one: a constant series is then exactly 0, and sums keep their digits
        first = x[known.argmax(axis=0), np.arange(len(coins))]
        xz, m = np.where(known, x - first, 0.0), known.astype("float64")
        n, sx, sxx = m.T @ m, xz.T @ m, (xz * xz).T @ m
        with np.errstate(divide="ignore", invalid="ignore"):
            spread = sxx - sx * sx / n
            corr = (xz.T @ xz - sx * sx.T / n) / np.sqrt(spread * spread.T)
        # each pair belongs to exactly one block pair: the one of its two blocks
        block = pdf.drop_duplicates("coin_id").set_index("coin_id")["blk"].loc[coins].to_numpy()
        low, high = np.minimum.outer(block, block), np.maximum.outer(block, block)
        own = np.triu((n >= 2) & (low == pdf["bi"].iloc[0]) & (high == pdf["bj"].iloc[0]), 1)
        constant = sxx == 0
        corr[constant | constant.T] = np.nan
        # where little of the sum of squares is left, the shared dates are looked at one by one
        thin = (spread <= 1e-6 * sxx) & ~constant
        for i, j in np.argwhere(own & (thin | thin.T) & ~(constant | constant.T)):
            shared = known[:, i] & known[:, j]
            one, two = x[shared, i], x[shared, j]
            corr[i, j] = np.corrcoef(one, two)[0, 1] if np.ptp(one) and np.ptp(two) else np.nan
        at = np.nonzero(own)
        found = pd.Series(np.clip(corr[at], -1.0, 1.0)).astype(object)
        return pd.DataFrame({
            "coin_a": coins[at[0]], "coin_b": coins[at[1]], "n_days": n[at].astype("int64"), "corr": found.where(found.notna(), None),
        })

    polled = markets.where(F.col("id").isNotNull()).select(F.col("id").alias("coin_id")).distinct()
    blocks = polled.agg(F.greatest(F.ceil(F.count(F.lit(1)) / block_assets), F.lit(1)).cast("int")).scalar()
    r = (
        _with_prev_price(clean)
        .withColumn("ret", double_return(F.col("price_usd"), F.col("_prev"), 1.0))
        .where(F.col("ret").isNotNull())
        .join(polled, "coin_id", "left_semi")
        .select("coin_id", "price_date", "ret", blocks.alias("_blocks"))
        .withColumn("blk", F.pmod(F.xxhash64("coin_id"), F.col("_blocks")).cast("int"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    routed = r.select("*", other).select(
        "*", F.least("blk", "_other").alias("bi"), F.greatest("blk", "_other").alias("bj")
    ).drop("_other", "_blocks")
    return routed.groupBy("bi", "bj").applyInPandas(block_correlations, _CORR_SCHEMA)


# --------------------------------------------------------------------------- dashboard extras


def top_movers(latest: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` biggest 24h gainers and the ``n`` biggest losers of the latest state (NULL changes left out).

    ``side`` is 'gainer' or 'loser', ``pos`` numbers each side from 1; ties go to the smaller id.
    """
    moved = latest.where(F.col("price_change_pct_24h").isNotNull()).select(
        "coin_id", "coin_name", "price_usd", "price_change_pct_24h", "market_cap_rank"
    )
    up = moved.withColumn("side", F.lit("gainer")).withColumn(
        "pos", F.row_number().over(Window.partitionBy("side").orderBy(F.col("price_change_pct_24h").desc(), "coin_id"))
    )
    down = moved.withColumn("side", F.lit("loser")).withColumn(
        "pos", F.row_number().over(Window.partitionBy("side").orderBy(F.col("price_change_pct_24h").asc(), "coin_id"))
    )
    cols = ["side", "pos", "coin_id", "coin_name", "price_usd", "price_change_pct_24h", "market_cap_rank"]
    return up.where(F.col("pos") <= n).select(*cols).unionByName(down.where(F.col("pos") <= n).select(*cols)).withColumn(
        "pos", F.col("pos").cast("int")
    )


def dominance_trend(global_stats: DataFrame) -> DataFrame:
    """Per UTC day: the closing BTC and ETH dominance and their change from the previous day with a close.

    One row per day, so the day-ordered window holds one row per calendar day of the log.
    """
    g = global_stats.where(F.col("extracted_at").isNotNull()).distinct()
    close = g.groupBy(day_of(F.col("extracted_at")).alias("day")).agg(
        F.max_by(F.struct("btc_dominance", "eth_dominance"), "extracted_at").alias("c")
    )
    w = Window.orderBy("day")
    btc, eth = F.col("c.btc_dominance"), F.col("c.eth_dominance")
    return close.select(
        "day",
        btc.alias("btc_dominance"),
        eth.alias("eth_dominance"),
        (btc - F.lag(btc).over(w)).alias("btc_change"),
        (eth - F.lag(eth).over(w)).alias("eth_change"),
    )
