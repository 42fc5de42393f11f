"""Price candles kept up to date while polls stream in.

A micro-batch stores what its rows say about each poll, then builds the candles of the days that it touches anew from all
that is stored of them, and those of their weeks from the days. A late row costs no more than its own day and week, and a
repeated row or micro-batch changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.calendar import day_of
from tidemark.operators.candles import hourly_candles, poll_prices, week_of, wider_candles
from tidemark.sources import schemas
from tidemark.sources.store import DAY_COL, DatedTable, DayLog, join_path, materialize
from tidemark.streaming.state import market_stream

CANDLES = T.StructType(
    [
        T.StructField("coin_id", T.StringType()), T.StructField("period_start", schemas.TS),
        *(T.StructField(name, schemas.MONEY) for name in ("open_price", "high_price", "low_price", "close_price")), T.StructField("polls", T.LongType()),
    ]
)
POLLS = T.StructType(
    [
        T.StructField("coin_id", T.StringType()), T.StructField("extracted_at", schemas.TS),
        T.StructField("quote", T.StructType([T.StructField("last_updated", schemas.TS), T.StructField("price", schemas.MONEY)])),
        T.StructField("high", schemas.MONEY), T.StructField("low", schemas.MONEY),
    ]
)
WIDTHS = ("1h", "1d", "1w")


def _table(spark: SparkSession, out_dir: str, width: str) -> DatedTable:
    return DatedTable(spark, join_path(out_dir, f"candles_{width}"), CANDLES)


def start_price_candles(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str,
    available_now: bool = True, interval: str = "30 minutes", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep hourly, daily and weekly candles of a market log that arrives as a stream."""
    polls = DayLog(spark, join_path(out_dir, "poll_prices"), POLLS)
    hours, days, weeks = (_table(spark, out_dir, width) for width in WIDTHS)
    day = day_of(F.col("period_start"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        polls.append(poll_prices(batch), batch_id)
        stored = polls.partitioned(before=batch_id + 1)
        touched = [r[0] for r in stored.where(F.col("batch") == batch_id).select(DAY_COL).distinct().collect()]
        if not touched:
            return
        hourly = materialize(hourly_candles(stored.where(F.col(DAY_COL).isin(*touched))))
        hours.replace(hourly, day)
        days.replace(wider_candles(hourly, day), day)
        mondays = {d - timedelta(days=d.weekday()) for d in touched}
        of_weeks = days.read([monday + timedelta(days=k) for monday in sorted(mondays) for k in range(7)])
        weeks.replace(wider_candles(of_weeks, week_of(day)), day)

    w = market_stream(spark, log_dir, max_files_per_trigger).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)).start()


def price_candles_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All candles that a stream has kept: ``coin_id, width, period_start``, four prices and the number of polls."""
    tables = [_table(spark, out_dir, width).read().select("coin_id", F.lit(width).alias("width"), *CANDLES.fieldNames()[1:]) for width in WIDTHS]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])
