"""Continuously maintained state over the market poll log read as a stream.

* ``start_latest_markets`` - the newest row per asset.
* ``start_poll_quality`` - per-poll data-quality counts; each micro-batch
  recounts the days it touches from the stored rows, late ones included.
* ``start_rank_changes`` - the type-2 rank dimension and rank-change table,
  advanced poll by poll in poll-time order.
* ``start_rank_feed`` - rank movements of a dimension whose changes arrive as
  committed versions, in any order.

The poll log stream is a folder of Parquet files read under the fixed
``coin_markets`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import polled_states
from tidemark.operators.latest import latest_per_key, newest_market_order
from tidemark.plans import models
from tidemark.plans.diagnostics import poll_inventory, poll_inventory_from_marks, poll_row_marks
from tidemark.plans.dimension import LINKED_VERSIONS, VERSION_KEYS, RankDimension
from tidemark.sources import schemas
from tidemark.sources.store import DAY_COL, DatedTable, DayLog, KeyedTable, LastState, join_path, materialize, month_of, on_days


def market_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of poll-log Parquet files as a stream."""
    reader = spark.readStream.schema(schemas.COIN_MARKETS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_dir)


def _start(stream: DataFrame, apply, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


# --------------------------------------------------------------------------- latest state


def _latest_table(spark: SparkSession, out_dir: str) -> LastState:
    return LastState(spark, join_path(out_dir, "latest_markets"), schemas.COIN_MARKETS)


def start_latest_markets(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str,
    available_now: bool = True, interval: str = "30 minutes", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the newest poll-log row per asset: newest ``extracted_at`` (NULL newest), then ``last_updated``.

    The stored table has one row per asset; a late, older row never replaces it.
    """
    table = _latest_table(spark, out_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = table.read(before=batch_id)
        rows = batch if before is None else before.unionByName(batch)
        table.write(latest_per_key(rows, "id", newest_market_order()), batch_id)

    return _start(market_stream(spark, log_dir, max_files_per_trigger), apply, checkpoint, available_now, interval)


def latest_markets_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest-state table a latest-markets stream maintains, conformed like ``latest_markets``."""
    rows = _latest_table(spark, out_dir).read()
    return models.conform(spark.createDataFrame([], schemas.COIN_MARKETS) if rows is None else rows, models.MARKET_RENAMES)


# --------------------------------------------------------------------------- poll quality


def _poll_table(spark: SparkSession, out_dir: str) -> DatedTable:
    schema = poll_inventory(spark.createDataFrame([], schemas.COIN_MARKETS)).schema
    return DatedTable(spark, join_path(out_dir, "poll_quality"), schema)


def start_poll_quality(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str,
    available_now: bool = True, interval: str = "30 minutes", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-poll row, asset, repeat and missing-value counts current as rows stream in.

    A mark of each row is stored by the day of its poll, and a micro-batch counts the polls of the days that it touches anew
    from these short marks. Nothing is kept in memory or in the state store.
    """
    rows = DayLog(spark, join_path(out_dir, "poll_marks"), poll_row_marks(spark.createDataFrame([], schemas.COIN_MARKETS)).schema)
    polls = _poll_table(spark, out_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows.append(poll_row_marks(batch), batch_id)
        stored = rows.partitioned(before=batch_id + 1)
        touched = [r[0] for r in stored.where(F.col("batch") == batch_id).select(DAY_COL).distinct().collect()]
        if touched:
            polls.replace(poll_inventory_from_marks(stored.where(on_days(F.col(DAY_COL), touched))), F.to_date("extracted_at"))

    return _start(market_stream(spark, log_dir, max_files_per_trigger), apply, checkpoint, available_now, interval)


def poll_quality_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-poll quality table a poll-quality stream maintains."""
    return _poll_table(spark, out_dir).read()


# --------------------------------------------------------------------------- rank changes


APPLIED = T.StructType([T.StructField("extracted_at", schemas.TS), T.StructField("id", T.StringType())])


def start_rank_changes(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str, start_versions: DataFrame,
    available_now: bool = True, interval: str = "30 minutes", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Advance the rank dimension and the rank-change table as polls arrive.

    A micro-batch may hold several polls; they are applied in poll-time order
    in one pass. A poll may arrive in several files: of the last
    applied poll, assets not yet seen still count. Everything older is skipped,
    so a replayed micro-batch changes nothing.
    """
    dimension = RankDimension(spark, out_dir, start_versions)
    applied = LastState(spark, join_path(out_dir, "last_poll"), APPLIED)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("extracted_at").isNotNull() & F.col("id").isNotNull())
        done = applied.read(before=batch_id)
        if done is not None:
            last = done.agg(F.max("extracted_at")).scalar()
            rows = rows.where(last.isNull() | (F.col("extracted_at") >= last)).join(done, ["extracted_at", "id"], "left_anti")
        states = materialize(polled_states(rows))
        dimension.advance(states.withColumn("at", F.col("extracted_at")), batch_id)
        polled = states.select("extracted_at", "id")
        polled = materialize(polled if done is None else polled.unionByName(done))
        applied.write(polled.where(F.col("extracted_at") == polled.agg(F.max("extracted_at")).scalar()), batch_id)

    return _start(market_stream(spark, log_dir, max_files_per_trigger), apply, checkpoint, available_now, interval)


def rank_versions_table(spark: SparkSession, out_dir: str, start_versions: DataFrame) -> DataFrame:
    return RankDimension(spark, out_dir, start_versions).versions.read()


def rank_changes_table(spark: SparkSession, out_dir: str, start_versions: DataFrame) -> DataFrame:
    return RankDimension(spark, out_dir, start_versions).changes.read()


# --------------------------------------------------------------------------- rank feed


def _followed(spark: SparkSession, out_dir: str, start_versions: DataFrame) -> KeyedTable:
    base = models.with_previous_rank(start_versions)
    return KeyedTable(spark, join_path(out_dir, "followed_versions"), LINKED_VERSIONS, VERSION_KEYS, month_of("valid_from"), base=base)


def start_rank_feed(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str, start_versions: DataFrame,
    available_now: bool = True, interval: str = "30 minutes", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep rank movements complete while versions are committed on top of ``start_versions``, in any order.

    Of the commits of a version the newest counts. A late one can come between two versions, so every version of an asset
    that a micro-batch touches is given its preceding rank anew. Versions without one stay stored, too, since a later commit
    may give them one; ``rank_feed_table`` leaves them out.
    """
    base = start_versions.withColumn("committed_at", F.lit(None).cast(schemas.TS))
    newest = [F.col("committed_at").desc_nulls_last()]
    versions = KeyedTable(spark, join_path(out_dir, "committed_versions"), schemas.RANK_VERSION_CHANGES, VERSION_KEYS, month_of("valid_from"), newest, base)
    followed = _followed(spark, out_dir, start_versions)

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions.merge(batch)
        touched = batch.select("coin_id").distinct()
        current = materialize(versions.read().join(touched, "coin_id", "left_semi").drop("committed_at"))
        followed.merge(models.with_previous_rank(current))

    reader = spark.readStream.schema(schemas.RANK_VERSION_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(reader.parquet(feed_dir), apply, checkpoint, available_now, interval)


def rank_feed_table(spark: SparkSession, out_dir: str, start_versions: DataFrame) -> DataFrame:
    """The rank movements that a feed has led to so far."""
    return models.rank_movements(_followed(spark, out_dir, start_versions).read())
