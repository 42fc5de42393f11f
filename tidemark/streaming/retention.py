"""Retention of the stored poll logs, driven by the clock of the refresh runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import schemas
from tidemark.sources.store import DayLog, LastState, join_path

CLOCK = T.StructType([T.StructField("now", schemas.TS)])


def start_purge(
    spark: SparkSession, runs_dir: str, logs: Sequence[DayLog], out_dir: str, checkpoint: str, days: int = 90,
    available_now: bool = True, interval: str = "30 minutes", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Delete the rows of ``logs`` that are more than ``days`` older than the newest refresh run seen.

    ``runs_dir`` gets a Parquet file with ``run_at`` for the runs as they start, in any order and as often as may be. The clock
    is kept under ``out_dir``; late and repeated runs don't move it.
    """
    clock = LastState(spark, join_path(out_dir, "clock"), CLOCK)

    def apply(runs: DataFrame, batch_id: int) -> None:
        before = clock.read(before=batch_id)
        then = None if before is None else before.agg(F.max("now")).first()[0]
        now = max((t for t in (then, runs.agg(F.max("run_at")).first()[0]) if t is not None), default=None)
        if now != then:
            for log in logs:
                log.delete_before(now - timedelta(days=days))
        # the clock moves on when everything is deleted, so a purge that fails is done again
        clock.write(spark.createDataFrame([(now,)], CLOCK), batch_id)

    reader = spark.readStream.schema(schemas.REFRESH_RUNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    w = reader.parquet(runs_dir).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)).start()
