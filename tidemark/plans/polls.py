"""Jobs over whole polls of the market log: stays on the page, refresh by refresh replay, and daily backfills.

Running totals over poll times are taken day by day, with one carried total per day, so no task holds the whole log's
polls. Windows per asset hold one row per poll or day of that asset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import day_of
from tidemark.functions.exact import ratio
from tidemark.operators.changes import replay_snapshots
from tidemark.operators.latest import latest_per_key, market_tie_break
from tidemark.operators.sequence import week_bucket, with_neighbour
from tidemark.plans import ingest, models
from tidemark.sources.store import materialize


def running_total(rows: DataFrame, time: str, value: Column, out: str) -> DataFrame:
    """``rows``, one for each ``time``, with the sum of ``value`` up to and including each of them."""
    dated = rows.withColumns({"_day": day_of(F.col(time)), "_value": value.cast("long")})
    within = F.sum("_value").over(Window.partitionBy("_day").orderBy(time))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("_day").agg(F.sum("_value").alias("_sum")).select("_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    return dated.withColumn(out, within).join(days, "_day").withColumn(out, F.col(out) + F.col("_before")).drop("_day", "_value", "_before")


def counted_polls(polled: DataFrame) -> DataFrame:
    """Every poll time of ``polled`` (one row per poll and id), whether the poll is ``full``, and the full polls up to it.

    A full poll has at least two distinct ids; a watch poll has one.
    """
    polls = polled.groupBy("extracted_at").agg((F.count(F.lit(1)) >= 2).alias("full"))
    return running_total(polls, "extracted_at", F.col("full"), "full_polls")


def page_spells(markets: DataFrame) -> DataFrame:
    """Every unbroken run of full polls that an asset was part of; polls of a single asset don't matter."""
    rank = F.col("market_cap_rank")
    polled = materialize(
        markets.where(F.col("extracted_at").isNotNull() & F.col("id").isNotNull())
        .groupBy("extracted_at", "id").agg(F.min(rank).alias("best"), F.max(rank).alias("worst"))
    )
    full = materialize(counted_polls(polled).where("full"))
    nth = F.row_number().over(Window.partitionBy("id").orderBy("full_polls"))
    stays = polled.join(full, "extracted_at").withColumn("_spell", F.col("full_polls") - nth)
    return stays.groupBy("id", "_spell").agg(
        F.min("extracted_at").alias("entered_at"), F.max("extracted_at").alias("last_seen_at"), F.count(F.lit(1)).alias("polls"),
        F.min("best").alias("best_rank"), F.max("worst").alias("worst_rank"),
    ).select(
        F.col("id").alias("coin_id"), "entered_at", "last_seen_at", "polls", "best_rank", "worst_rank",
        (F.col("last_seen_at") == full.agg(F.max("extracted_at")).scalar()).alias("ongoing"),
    )


def price_reconciliation(markets: DataFrame, history: DataFrame) -> DataFrame:
    """Each asset's last polled price of a day next to the price that its history has for that day."""
    order = [F.col("extracted_at").desc(), F.col("last_updated").desc_nulls_last(), F.col("current_price").desc()]
    priced = markets.where(F.col("extracted_at").isNotNull() & F.col("current_price").isNotNull())
    priced = priced.select(F.col("id").alias("coin_id"), day_of(F.col("extracted_at")).alias("price_date"), "extracted_at", "last_updated", "current_price")
    close = latest_per_key(priced, ["coin_id", "price_date"], order).join(history.select("coin_id").distinct(), "coin_id", "left_semi")
    known = history.select("coin_id", "price_date", F.col("price_usd").alias("history_price"))
    return close.join(known, ["coin_id", "price_date"], "left").select(
        "coin_id", "price_date", F.col("current_price").alias("log_close"), "history_price",
        ratio(F.col("current_price") - F.col("history_price"), "history_price", 4, percent=True).alias("deviation_pct"),
    )


def _newest_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(rows, keys, [F.col("extracted_at").desc(), F.col("last_updated").desc_nulls_last(), *market_tie_break()])


def _on_every_day(rows: DataFrame, keys: list[str], days: DataFrame) -> DataFrame:
    """``rows``, at most one per key and ``day``, repeated on every later day of ``days`` until the key's next row."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.greatest(days.agg(F.max("day")).scalar(), F.col("day")))
    spread = rows.withColumn("_until", until).withColumn("day", F.explode(F.sequence("day", "_until"))).drop("_until")
    return spread.join(F.broadcast(days), "day", "left_semi")


def performance_by_day(markets: DataFrame, global_stats: DataFrame) -> DataFrame:
    """The performance table as it stood at the end of each day of the market log.

    The calendar and the newest global row of each day have one row per day, so they are sent to every executor.
    """
    dated = markets.where(F.col("extracted_at").isNotNull()).withColumn("day", day_of(F.col("extracted_at")))
    days = materialize(dated.select("day").distinct())
    newest = models.conform(_newest_of(dated, ["id", "day"]), models.MARKET_RENAMES, keep=("day",))
    analysis = _on_every_day(models.price_analysis(newest, keep=("day",)), ["coin_id"], days)
    context = global_stats.where(F.col("extracted_at").isNotNull()).withColumn("day", day_of(F.col("extracted_at")))
    context = latest_per_key(context, "day", [F.col("extracted_at").desc()])
    context = _on_every_day(models.global_context(models.conform(context, models.GLOBAL_RENAMES, keep=("day",)), keep=("day",)), [], days)
    return models.with_market_share(analysis.join(F.broadcast(context), "day"), keep=("day",))


def refresh_ledger(landed: DataFrame, markets: DataFrame, versions: DataFrame) -> DataFrame:
    """What each market poll, loaded or landed, brings as a refresh of its own, oldest first.

    One row per poll: its rows, assets seen for the first time, versions of the rank dimension that it opens and closes,
    and NULLs that the latest state then has among symbol, price and rank; a refresh with any has failed. The order in
    which payloads arrived doesn't matter, since every poll takes its place in time.
    """
    log = materialize(ingest.ingest_market_polls(markets, landed)).where(F.col("extracted_at").isNotNull())
    replayed = materialize(replay_snapshots(versions, log))
    known = log.where(F.col("id").isNotNull())
    missing = sum((F.col(c).isNull().cast("long") for c in ("symbol", "current_price", "market_cap_rank")), F.lit(0))
    state = materialize(_newest_of(known, ["id", "extracted_at"]).select("id", "extracted_at", missing.alias("missing")))
    steps = with_neighbour(state, ["id"], ["extracted_at"], ["missing"], "_prev", week_bucket("extracted_at"))
    first = F.col("_prev").isNull()
    by_poll = steps.groupBy("extracted_at").agg(
        F.count_if(first).alias("new_assets"), F.sum(F.col("missing") - F.coalesce("_prev.missing", F.lit(0))).alias("_change")
    )

    def versions_by(time: str, name: str) -> DataFrame:
        return replayed.where(F.col("coin_id").isNotNull()).groupBy(F.col(time).alias("extracted_at")).agg(F.count(F.lit(1)).alias(name))

    polls = log.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("n_rows"))
    loaded = markets.select("extracted_at").distinct().withColumn("_loaded", F.lit(True))
    for part in (loaded, by_poll, versions_by("valid_from", "opened"), versions_by("valid_to", "closed")):
        polls = polls.join(part, "extracted_at", "left")
    counted = running_total(polls.fillna(0, ["_change", "new_assets", "opened", "closed"]), "extracted_at", F.col("_change"), "violations")
    return counted.select(
        F.col("extracted_at").alias("poll_at"), F.col("_loaded").isNull().alias("landed"), "n_rows", "new_assets", "opened", "closed",
        "violations", (F.col("violations") > 0).alias("failed"),
    )


def history_mart_drift(clean: DataFrame, days: int = 90) -> DataFrame:
    """Per asset, how many rows of a history mart that grew day by day differ from a full build, and how far.

    The mart starts as a full build over all but the last ``days`` days; then each day's run adds that day's rows, ranked
    among the rows up to then, with the high taken over the rows it adds. An asset's series has one row per day.
    """
    price, start = F.col("price_usd"), F.date_sub(clean.agg(F.max("price_date")).scalar(), days - 1)
    rows = clean.select("coin_id", "price_date", "price_usd").withColumn("_added", F.col("price_date") >= start)
    # each asset's series is gathered once; only the rows of the last days count the higher prices before them
    series = rows.groupBy("coin_id").agg(F.collect_list(F.struct("price_date", "price_usd", "_added")).alias("all"))
    higher = F.transform(F.filter("all", lambda r: r["_added"]), lambda r: F.struct(
        r["price_date"].alias("price_date"),
        F.size(F.filter("all", lambda p: (p["price_date"] < r["price_date"]) & (p["price_usd"] > r["price_usd"]))).alias("_higher"),
    ))
    higher = series.select("coin_id", F.inline(higher))
    whole, part = Window.partitionBy("coin_id"), Window.partitionBy("coin_id", "_added")
    ranked = rows.join(higher, ["coin_id", "price_date"], "left").select(
        "*", F.rank().over(whole.orderBy(price.desc())).alias("_rank"), F.max(price).over(whole).alias("_high"),
        F.rank().over(part.orderBy(price.desc())).alias("_first_rank"), F.max(price).over(part).alias("_first_high"),
    )
    then = F.coalesce(F.col("_higher") + 1, F.col("_first_rank"))
    high = F.when(F.col("_added"), price).otherwise(F.col("_first_high"))
    both = ranked.select(
        "coin_id", "_rank", then.alias("_then"), ratio(price - F.col("_high"), "_high", 2, percent=True).alias("_distance"),
        ratio(price - high, high, 2, percent=True).alias("_distance_then"),
    )
    return both.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_rank") != F.col("_then")).alias("stale_ranks"),
        F.count_if((F.col("_rank") == 1) != (F.col("_then") == 1)).alias("stale_highs"),
        F.count_if(~F.col("_distance").eqNullSafe(F.col("_distance_then"))).alias("stale_distances"),
        F.max(F.abs(F.col("_rank") - F.col("_then"))).cast("long").alias("max_rank_gap"),
        F.max(F.abs(F.col("_distance") - F.col("_distance_then"))).cast("decimal(38,2)").alias("max_distance_gap"),
    )
