"""Stored marts: incremental merges into tables by month.

A run merges the rows it recomputed by their key: matched rows replaced, new rows added, others kept. Only the months that
it touches are written, and a run that is repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import series
from tidemark.plans import models
from tidemark.sources import schemas
from tidemark.sources.store import KeyedTable, LastState, materialize, month_of

HISTORY_MART_KEYS = ("coin_id", "price_date")
RANK_CHANGE_KEYS = ("coin_id", "changed_at")

#: earlier rows that the longest rolling metric of a new day needs
TAIL = 29
#: what new days need to know of an asset's series: its last rows, all its prices for their ranks, and how far it goes
SERIES_STATE = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("tail", T.ArrayType(T.StructType([f for f in schemas.PRICE_HISTORY.fields if f.name not in ("coin_id", "extracted_at")]))),
        T.StructField("prices", T.ArrayType(schemas.MONEY)),
        T.StructField("last_date", T.DateType()),
        T.StructField("last_change", schemas.TS),
    ]
)


def series_states(clean: DataFrame) -> DataFrame:
    """The state of each asset's series, from its priced rows. A series has a row per day, so a state stays small."""
    points = F.array_sort(F.collect_list(F.struct(*(f.name for f in SERIES_STATE["tail"].dataType.elementType.fields))))
    grouped = clean.groupBy("coin_id").agg(points.alias("points"), F.max("price_date").alias("last_date"), F.max("extracted_at").alias("last_change"))
    tail = F.slice("points", F.greatest(F.size("points") - TAIL + 1, F.lit(1)), F.lit(TAIL))
    return grouped.select("coin_id", tail.alias("tail"), F.col("points.price_usd").alias("prices"), "last_date", "last_change")


def metrics_of_new_days(states: DataFrame, new: DataFrame) -> DataFrame:
    """``rolling_metrics`` of the ``new`` rows, which are later than all that the states know."""
    known = states.select("coin_id", F.inline("tail")).withColumn("_new", F.lit(False))
    both = known.unionByName(new.select(*(c for c in known.columns if c != "_new")).withColumn("_new", F.lit(True)))
    # rows of the tail only fill the windows; ranks count the new rows here and all earlier prices by the state
    among_new = F.rank().over(Window.partitionBy("coin_id", "_new").orderBy(F.desc("price_usd")))
    measured = series.rolling_metrics(both, keep=("_new", among_new.alias("_rank"))).where("_new")
    higher = F.size(F.filter("prices", lambda p: p > F.col("price_usd")))
    rank = (F.col("_rank") + F.when(F.col("prices").isNull(), 0).otherwise(higher)).cast("long")
    return measured.join(states.select("coin_id", "prices"), "coin_id", "left").withColumn("price_rank_desc", rank).drop("_new", "_rank", "prices")


def _extended(states: DataFrame, new: DataFrame) -> DataFrame:
    """The states with the new rows added."""
    more = series_states(new).select("coin_id", *(F.col(c).alias(f"_{c}") for c in SERIES_STATE.fieldNames()[1:]))
    none = {c: F.coalesce(c, F.array().cast(SERIES_STATE[c].dataType)) for c in ("tail", "prices")}
    added = {c: F.coalesce(f"_{c}", F.array().cast(SERIES_STATE[c].dataType)) for c in none}
    tail = F.concat(none["tail"], added["tail"])
    return states.join(more, "coin_id", "full").select(
        "coin_id", F.slice(tail, F.greatest(F.size(tail) - TAIL + 1, F.lit(1)), F.lit(TAIL)).alias("tail"), F.concat(none["prices"], added["prices"]).alias("prices"),
        F.greatest("last_date", "_last_date").alias("last_date"), F.greatest("last_change", "_last_change").alias("last_change"),
    )


def history_mart_table(spark: SparkSession, path: str, schema) -> KeyedTable:
    return KeyedTable(spark, path, schema, HISTORY_MART_KEYS, month_of("price_date"))


def rank_change_table(spark: SparkSession, path: str, base: DataFrame) -> KeyedTable:
    """The stored rank changes; ``base`` holds those that the table started from, and may be empty."""
    return KeyedTable(spark, path, base.schema, RANK_CHANGE_KEYS, month_of("changed_at"), base=base)


def run_history_mart(spark: SparkSession, path: str, run_id: int, history: DataFrame, markets: DataFrame) -> DataFrame:
    """One incremental run of the stored history mart; returns the stored mart after the run.

    The first run is a full build. Later runs read only the days after the greatest one stored, and what the run before has
    kept of each asset's series. An asset with older days that were written since then, which shows in their extraction
    times, has its state taken anew from its whole history; stored rows of the mart are never revised.
    """
    latest, clean = models.latest_markets(markets), models.clean_history(history)
    empty = models.price_history_mart(models.rolling_metrics(clean.limit(0)), latest.limit(0))
    table = history_mart_table(spark, path, empty.schema)
    known = LastState(spark, f"{path.rstrip('/')}_series", SERIES_STATE)
    states = known.read(before=run_id)
    until, seen = (None, None) if states is None else states.agg(F.max("last_date"), F.max("last_change")).first()
    if until is None:
        table.merge(models.price_history_mart(models.rolling_metrics(clean), latest))
        known.write(series_states(clean), run_id)
        return table.read()
    old = F.col("price_date") <= F.lit(until)
    revised = materialize(history.where(old & (F.col("extracted_at") > F.lit(seen).cast(schemas.TS))).select("coin_id").distinct())
    if not revised.isEmpty():
        anew = series_states(clean.where(old).join(revised, "coin_id", "left_semi"))
        states = materialize(states.join(revised, "coin_id", "left_anti").unionByName(anew))
    new = clean.where(~old)
    table.merge(models.finished_history_mart(metrics_of_new_days(states, new), latest))
    known.write(_extended(states, new), run_id)
    return table.read()


def run_rank_changes(spark: SparkSession, path: str, versions: DataFrame) -> DataFrame:
    """One incremental run of the stored rank-change table; returns the stored table after the run."""
    table = rank_change_table(spark, path, models.rank_changes(versions.limit(0)))
    table.merge(models.rank_changes_increment(table.read(), versions))
    return table.read()
