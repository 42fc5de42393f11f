"""The recurring refresh: load landed polls, purge, snapshot the rank dimension, rebuild the models, run the checks.

Every market poll is one refresh. Any number of them are applied in one pass, with the result that one refresh after the
other would have had. Three things make that possible:

* the state of an asset at a refresh is its newest row up to then, so snapshots of all refreshes are a replay of states;
* what the checks count at a refresh is a running total: a state adds its missing values when a refresh first sees it and
  takes them away when the next one replaces it or when it expires;
* nothing is read again that an earlier batch has settled. Small tables carry over the latest row and the newest versions
  of each asset, and the failures counted so far.

``Warehouse`` keeps the stored tables of one deployment under a folder. Each batch writes partitions of its own, so a batch
that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.latest import latest_per_key, newest_market_order
from tidemark.plans import diagnostics, ingest, marts, models
from tidemark.plans.dimension import RankDimension
from tidemark.plans.ingest import LEDGER_SCHEMA, QUARANTINE_SCHEMA
from tidemark.sources import payloads, schemas
from tidemark.sources.store import BatchLog, DayLog, LastState, join_path, materialize
from tidemark.sources.tables import path_exists

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("refresh_at", schemas.TS),
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("refresh_failed", T.BooleanType()),
    ]
)

#: what the checks count in a row of the latest state
MISSING = {"coin_id": "id", "coin_symbol": "symbol", "price_usd": "current_price", "market_cap_rank": "market_cap_rank", "market_cap_usd": "market_cap"}
#: the batch that holds the tables a warehouse started from
START = -1

#: models exposed as views and marts replaced in full
VIEWS = ("latest_markets", "latest_global", "clean_history", "price_analysis", "rolling_metrics")
MARTS = ("asset_performance", "price_history_mart", "rank_changes")


def build_models(markets: DataFrame, global_log: DataFrame, history: DataFrame, versions: DataFrame) -> dict[str, DataFrame]:
    """Every model, from the four stored tables."""
    latest = models.latest_markets(markets)
    glob = models.latest_global(global_log)
    clean = models.clean_history(history)
    analysis = models.price_analysis(latest)
    metrics = models.rolling_metrics(clean)
    return {
        "latest_markets": latest,
        "latest_global": glob,
        "clean_history": clean,
        "price_analysis": analysis,
        "rolling_metrics": metrics,
        "asset_performance": models.asset_performance(analysis, glob),
        "price_history_mart": models.price_history_mart(metrics, latest),
        "rank_changes": models.rank_changes(versions),
    }


def publish_models(spark: SparkSession, built: dict[str, DataFrame], mart_dir: str) -> DataFrame:
    """Expose the staging and intermediate models as temporary views and replace the stored marts in full.

    Returns one row per published object: ``name, kind, location``, and the
    marts' row counts read back from storage.
    """
    rows = []
    for name in VIEWS:
        built[name].createOrReplaceTempView(name)
        rows.append((name, "view", None))
    for name in MARTS:
        path = join_path(mart_dir, name)
        built[name].write.mode("overwrite").parquet(path)
        rows.append((name, "table", path))
    listing = spark.createDataFrame(rows, "name string, kind string, location string")
    counts = None
    for name in MARTS:
        c = spark.read.parquet(join_path(mart_dir, name)).agg(F.count(F.lit(1)).alias("rows")).withColumn("name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "name", "left").select("name", "kind", "location", "rows")


def states_at(latest: DataFrame, polled: DataFrame, first: Column, kept_for: timedelta) -> DataFrame:
    """Each asset's newest row at every refresh that changes it, with the refresh's time ``at``.

    ``latest`` has the latest rows from before the ``first`` refresh, and ``polled`` new rows with their ``at``. Rows that have
    expired when a refresh runs are no states.
    """
    rows = latest.withColumn("at", first).unionByName(polled)
    rows = rows.where(F.col("extracted_at").isNull() | (F.col("extracted_at") >= F.col("at") - F.lit(kept_for)))
    return latest_per_key(rows, ["id", "at"], newest_market_order())


def running_failures(refreshes: DataFrame, states: DataFrame, kept_for: timedelta) -> DataFrame:
    """``refreshes`` with the rows of the latest state at each (``assets``) and the missing values in them.

    A state counts from its refresh on, until the next one of its asset or until it expires. The window over all of it has
    a few rows per refresh.
    """
    following = F.lead("at").over(Window.partitionBy("id").orderBy("at"))
    expired = F.col("extracted_at") + F.lit(kept_for + timedelta(microseconds=1))
    counts = {"assets": F.lit(1), **{name: F.col(column).isNull().cast("long") for name, column in MISSING.items()}}
    counted = states.select("at", F.least(following, expired).alias("until"), *(c.cast("long").alias(n) for n, c in counts.items()))
    gone = counted.where("until is not null").select(F.greatest("at", "until").alias("at"), *((-F.col(n)).alias(n) for n in counts))
    events = counted.drop("until").unionByName(gone).groupBy("at").agg(*(F.sum(n).alias(n) for n in counts))
    up_to_here = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = events.withColumn("refresh_at", F.lit(None).cast(schemas.TS)).unionByName(refreshes.select(F.col("refresh_at").alias("at"), "refresh_at"), allowMissingColumns=True)
    return marked.select("refresh_at", *(F.coalesce(F.sum(n).over(up_to_here), F.lit(0)).alias(n) for n in counts)).where("refresh_at is not null")


def with_global_context(refreshes: DataFrame, global_rows: DataFrame, kept_for: timedelta) -> DataFrame:
    """``refreshes`` with the newest row ``context`` of the global log at each, NULL if there is none.

    A refresh takes the global rows that land before the next one. The window has one row per refresh and global row.
    """
    until = F.coalesce(F.lead("refresh_at").over(Window.orderBy("refresh_at")), F.lit("9999-12-31").cast(schemas.TS))
    marks = refreshes.select("*", until.alias("_time"), F.lit(None).cast(global_rows.select(F.struct("*")).schema[0].dataType).alias("context"))
    rows = global_rows.select(F.col("extracted_at").alias("_time"), F.struct("*").alias("context"))
    both = marks.unionByName(rows, allowMissingColumns=True)
    before = Window.orderBy("_time", F.col("context").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.last("context", ignorenulls=True).over(before)
    known = both.withColumn("context", newest).where("refresh_at is not null").drop("_time")
    return known.withColumn("context", F.when(F.col("context.extracted_at") >= F.col("refresh_at") - F.lit(kept_for), F.col("context")))


def checked(refreshes: DataFrame, history_failures: dict[str, int]) -> DataFrame:
    """The report of every refresh: one row per declared rule.

    ``refreshes`` has the running totals, the global ``context`` and ``rank_changes``, the changes without a current rank.
    ``history_failures`` has the rows of the price history without an asset or day; they never change, since landed ones are
    complete. Rules that the models can't break by their construction have no failures.
    """
    context, assets = F.col("context"), F.when(F.col("context").isNull(), 0)
    no_total = F.coalesce(context["total_market_cap_usd"] == 0, F.lit(True))
    failures = {("latest_markets", c): F.col(c) for c in diagnostics.NOT_NULL_RULES["latest_markets"]}
    failures |= {("asset_performance", c): assets.otherwise(F.col(c)) for c in diagnostics.NOT_NULL_RULES["latest_markets"]}
    failures |= {
        ("asset_performance", "coin_market_dominance_pct"): assets.when(no_total, F.col("assets")).otherwise(F.col("market_cap_usd")),
        ("latest_global", "total_market_cap_usd"): (context.isNotNull() & context["total_market_cap_usd"].isNull()).cast("long"),
        ("latest_global", "btc_dominance_pct"): (context.isNotNull() & context["btc_dominance"].isNull()).cast("long"),
        ("rank_changes", "current_rank"): F.col("rank_changes"),
    }
    failures |= {(model, c): F.lit(n) for model in ("clean_history", "price_history_mart") for c, n in history_failures.items()}
    rules = [(model, c, "not_null") for model, columns in diagnostics.NOT_NULL_RULES.items() for c in columns]
    rules += [(model, c, "unique") for model, columns in diagnostics.UNIQUE_RULES.items() for c in columns]
    rules += [(model, c, "accepted_values") for model, c in diagnostics.ACCEPTED_VALUES_RULES]
    rows = F.array(*(
        F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                 (failures.get((m, c), F.lit(0)) if rule == "not_null" else F.lit(0)).cast("long").alias("failures"))
        for m, c, rule in rules
    ))
    listed = refreshes.select("refresh_at", rows.alias("r")).withColumn("refresh_failed", F.exists("r", lambda r: r["failures"] > 0))
    return listed.select("refresh_at", F.inline("r"), "refresh_failed").withColumn("passed", F.col("failures") == 0)


class Warehouse:
    """The stored tables of a refresh pipeline under ``out_dir``, started from the tables ``start``."""

    def __init__(self, spark: SparkSession, out_dir: str, start: dict[str, DataFrame], retention_days: int = 90):
        self.spark, self.kept_for, self.start = spark, timedelta(days=retention_days), start
        self.markets = DayLog(spark, join_path(out_dir, "coin_markets"), schemas.COIN_MARKETS)
        self.global_log = DayLog(spark, join_path(out_dir, "global_stats"), schemas.GLOBAL_STATS)
        self.history = ingest.history_table(spark, join_path(out_dir, "price_history"), start["price_history"])
        self.ledger = BatchLog(spark, join_path(out_dir, "payload_ledger"), LEDGER_SCHEMA)
        self.quarantine = BatchLog(spark, join_path(out_dir, "quarantine"), QUARANTINE_SCHEMA)
        self.reports = BatchLog(spark, join_path(out_dir, "quality_reports"), REPORT_SCHEMA)
        self.latest = LastState(spark, join_path(out_dir, "latest_rows"), schemas.COIN_MARKETS)
        self.context = LastState(spark, join_path(out_dir, "latest_global"), schemas.GLOBAL_STATS)
        self.mart_dir = join_path(out_dir, "marts")
        self.dimension = RankDimension(spark, out_dir, start["rank_versions"])
        for name, log in (("coin_markets", self.markets), ("global_stats", self.global_log)):
            if not log.has(START):
                log.append(start[name], START)
        known = {"markets": start["coin_markets"], "global": start["global_stats"]}
        known = [ingest.poll_index(join_path(out_dir, f"{kind}_times"), log).withColumn("kind", F.lit(kind)) for kind, log in known.items()]
        self.known_polls = known[0].unionByName(known[1])

    def price_history(self) -> DataFrame:
        return self.history.read().select(*schemas.PRICE_HISTORY.fieldNames())

    def rank_versions(self) -> DataFrame:
        return self.dimension.versions.read()

    def _fresh(self, landed: DataFrame, batch: int) -> DataFrame:
        """Payloads that are new to the warehouse, each once, with the reason why any are rejected."""
        seen = self.ledger.read(before=batch).select("payload_id")
        # a poll that the starting logs hold is known, whatever payload brings it
        new = payloads.with_reason(landed.join(seen, "payload_id", "left_anti").join(self.known_polls, ["kind", "batch_ts"], "left_anti"))
        return materialize(new.select(*landed.columns, "reason"))

    def refresh(self, landed: DataFrame, batch: int) -> DataFrame:
        """Apply all landed payloads, one refresh per new market poll, and return the refreshes' reports.

        Batches are numbered in order. A refresh takes what lands before the next one. A poll that lands late joins
        the log at the first refresh, where it only matters for assets without newer rows. Payloads without any new market poll
        are loaded, and the next refresh reports on them. A refresh with a failed rule is marked, and keeps its tables.
        """
        fresh = self._fresh(landed, batch)
        good = fresh.where("reason is null").drop("reason")
        latest = self.latest.read(before=batch)
        latest = materialize(latest_per_key(self.start["coin_markets"], "id", newest_market_order())) if latest is None else latest
        context = self.context.read(before=batch)
        context = self.start["global_stats"].orderBy(F.desc("extracted_at")).limit(1) if context is None else context

        newest = latest.agg(F.max("extracted_at")).first()[0]
        later = F.lit(True) if newest is None else F.col("batch_ts") > F.lit(newest).cast(schemas.TS)
        refreshes = materialize(good.where((F.col("kind") == "markets") & later).select(F.col("batch_ts").alias("refresh_at")).distinct())
        first, last = refreshes.agg(F.min("refresh_at"), F.max("refresh_at")).first()

        # load
        polled = materialize(ingest.market_rows(good))
        global_rows = materialize(ingest.global_rows(good))
        self.markets.append(polled, batch)
        self.global_log.append(global_rows, batch)
        new_history = not good.where("kind = 'history'").isEmpty()
        if new_history:
            self.history.merge(ingest.history_winners(good))
        self.quarantine.append(fresh.where("reason is not null"), batch)

        if first is not None:
            # purge
            for log in (self.markets, self.global_log):
                log.delete_before(last - self.kept_for)
            # snapshot
            first = F.lit(first).cast(schemas.TS)
            states = materialize(states_at(latest, polled.withColumn("at", F.greatest("extracted_at", first)), first, self.kept_for))
            changes = self.dimension.advance(states.where("id is not null"), batch)
            # checks
            self.reports.append(self._report(refreshes, states, changes, context.unionByName(global_rows), first, batch), batch)

        # models
        latest = materialize(latest_per_key(latest.unionByName(polled), "id", newest_market_order()))
        if last is not None:
            latest = latest.where(F.col("extracted_at").isNull() | (F.col("extracted_at") >= F.lit(last - self.kept_for).cast(schemas.TS)))
        context = context.unionByName(global_rows).orderBy(F.desc("extracted_at")).limit(1)
        self.latest.write(latest, batch)
        self.context.write(context, batch)
        self._publish(latest, context, new_history, batch)
        # what has been applied is known only when all of it is stored, so a batch that fails is applied again
        self.ledger.append(fresh.select("payload_id", "kind", "batch_ts"), batch)
        return self.reports.appended().where(F.col("batch") == batch).drop("batch")

    def _report(self, refreshes: DataFrame, states: DataFrame, changes: DataFrame, global_rows: DataFrame, first: Column, batch: int) -> DataFrame:
        totals = with_global_context(running_failures(refreshes, states, self.kept_for), global_rows, self.kept_for)
        # rank changes without a current rank: those reported last, and the new ones up to each refresh
        earlier = self.reports.read(before=batch).where("model = 'rank_changes' and column_name = 'current_rank'").agg(F.max_by("failures", "refresh_at")).first()[0]
        if earlier is None:
            earlier = models.rank_changes(self.start["rank_versions"]).where("current_rank is null").count()
        without = models.rank_movements(changes).where(F.col("current_rank").isNull() & (F.col("changed_at") >= first))
        without = without.groupBy(F.col("changed_at").alias("refresh_at")).agg(F.count(F.lit(1)).alias("_more"))
        so_far = F.sum(F.coalesce("_more", F.lit(0))).over(Window.orderBy("refresh_at")) + earlier
        history = self.start["price_history"].where("price_usd is not null and (coin_id is null or price_date is null)")
        missing = history.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in ("coin_id", "price_date"))).first().asDict()
        return checked(totals.join(without, "refresh_at", "left").withColumn("rank_changes", so_far), missing)

    def _publish(self, latest: DataFrame, context: DataFrame, new_history: bool, batch: int) -> None:
        """Expose the views, replace the performance table and extend the history mart; the rank changes are written already."""
        built = build_models(latest, context, self.price_history(), self.start["rank_versions"])
        for name in VIEWS:
            built[name].createOrReplaceTempView(name)
        built["asset_performance"].write.mode("overwrite").parquet(join_path(self.mart_dir, "asset_performance"))
        mart = join_path(self.mart_dir, "price_history_mart")
        if new_history or not path_exists(self.spark, mart):
            marts.run_history_mart(self.spark, mart, batch, self.price_history(), latest)
