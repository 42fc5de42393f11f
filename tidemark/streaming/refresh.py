"""The refresh driven by landed payloads as they arrive.

Every poll of a micro-batch of the landing folder is one refresh, and one pass
applies them all (``plans.refresh``): the checkpoint records which files were
processed, the payload ledger skips payloads applied before, and a replayed
micro-batch rewrites only its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.refresh import Warehouse
from tidemark.streaming.ingest import landing_stream


def start_refresh_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Refresh the warehouse with every poll that lands."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        warehouse.refresh(batch, batch_id)
        batch.unpersist()

    w = landing_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(apply)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
