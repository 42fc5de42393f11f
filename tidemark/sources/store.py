"""Stored tables for incremental and streaming jobs on plain Parquet.

Plain Parquet has no transactions or ``MERGE``. These layouts keep the jobs
exactly-once and restartable without one:

* ``BatchLog``  - append-only: micro-batch ``b`` writes partition ``batch=b``
  in overwrite mode, so a replayed batch rewrites its own partition and never
  duplicates rows. Readers see the starting table plus every partition.
* ``DayLog``    - poll rows by the day of their time, so that old days can be
  deleted without touching the rest.
* ``DatedTable`` - a table by date, of which a batch replaces the dates it touches.
* ``LastState`` - a small table that every batch replaces, such as the latest
  row of each asset.
* ``KeyedTable`` - a ``DatedTable`` with a key: a batch is merged into the dates it
  touches, and merging it again changes nothing.

All write the partition of a batch in one Spark job into its own folder, whose
commit makes it visible at once. Readers of batch ``b`` exclude partitions ``>= b``, so a
replayed batch sees the same inputs as its first attempt.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import path_exists

BATCH_COL, DAY_COL = "batch", "day"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), for job state and scratch tables."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("spark.checkpoint.dir is not set; configure a shared folder for job state")
    return d


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run's tables, under the shared checkpoint folder.

    A local session without a checkpoint folder gets a temporary one.
    """
    if not spark.sparkContext.getCheckpointDir() and spark.sparkContext.master.startswith("local") and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return join_path(shared_dir(spark), name, uuid.uuid4().hex)


def replaced(df: DataFrame, path: str) -> DataFrame:
    """``df`` written in place of the table at ``path``, as stored. ``df`` must not read that table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back, cutting its lineage.

    Used where several branches of a plan read the same intermediate result:
    without it each branch would compute it again from the source tables. The
    folder is shared, reliable storage, so a lost executor loses nothing.
    """
    return replaced(df, new_folder(df.sparkSession, "tidemark-intermediate"))


def join_path(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


class BatchLog:
    """Append-only table: a starting DataFrame plus one partition per applied batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, base: DataFrame | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self.base = base if base is not None else spark.createDataFrame([], schema)

    def appended(self, before: int | None = None) -> DataFrame:
        """Rows written by batches (those before batch ``before`` when given), with their ``batch``."""
        full = T.StructType(list(self.schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        return df if before is None else df.where(F.col(BATCH_COL) < F.lit(before))

    def read(self, before: int | None = None) -> DataFrame:
        """The whole table: starting rows and appended rows."""
        return self.base.select(*self.schema.fieldNames()).unionByName(self.appended(before).drop(BATCH_COL))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, replacing any earlier attempt of the same batch.

        The batch goes straight into its own ``batch=<id>`` folder, so an empty
        batch still leaves a well-formed (empty) partition and a replay only
        replaces that folder.
        """
        out = df.select(*self.schema.fieldNames())
        out.write.mode("overwrite").parquet(join_path(self.path, f"{BATCH_COL}={batch_id}"))


class DayLog:
    """Append-only rows with a time, in one folder per batch and day of that time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, time: str = "extracted_at"):
        self.spark, self.path, self.schema, self.time = spark, path, schema, time

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, replacing any earlier attempt of the same batch."""
        rows = df.select(*self.schema.fieldNames()).withColumn(DAY_COL, F.to_date(self.time))
        rows.write.mode("overwrite").partitionBy(DAY_COL).parquet(join_path(self.path, f"{BATCH_COL}={batch_id}"))

    def has(self, batch_id: int) -> bool:
        """Whether a batch was written to its end."""
        return path_exists(self.spark, join_path(self.path, f"{BATCH_COL}={batch_id}", "_SUCCESS"))

    def partitioned(self, before: int | None = None) -> DataFrame:
        """All rows with their ``batch`` and ``day``; filters on these skip whole folders."""
        full = T.StructType([*self.schema.fields, T.StructField(BATCH_COL, T.LongType()), T.StructField(DAY_COL, T.DateType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        return df if before is None else df.where(F.col(BATCH_COL) < before)

    def read(self, before: int | None = None) -> DataFrame:
        return self.partitioned(before).drop(BATCH_COL, DAY_COL)

    def delete_before(self, cutoff: datetime) -> None:
        """Delete the rows whose time lies before ``cutoff`` from storage; rows without a time stay.

        Only days up to the cutoff's are read. A day that has expired as a whole is replaced by an empty one, and the
        cutoff's own day is written anew without its expired rows. Deleting again changes nothing.
        """
        old = self.partitioned().where(F.col(DAY_COL) <= cutoff.date())
        expired = F.col(self.time) < F.lit(cutoff).cast(T.TimestampNTZType())
        parts = old.groupBy(BATCH_COL, DAY_COL).agg(F.max(expired).alias("any"), F.min(expired).alias("all")).where("any").collect()
        if not all(p["all"] for p in parts):
            # readers see the old day or the new one: the partitions are swapped when all of them are written
            kept = materialize(old.where((F.col(DAY_COL) == cutoff.date()) & ~expired))
            kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL, DAY_COL).parquet(self.path)
        nothing = self.spark.createDataFrame([], self.schema).coalesce(1)
        for p in parts:
            if p["all"]:
                nothing.write.mode("overwrite").parquet(join_path(self.path, f"{BATCH_COL}={p[BATCH_COL]}", f"{DAY_COL}={p[DAY_COL]}"))


def on_days(day: Column, days: Sequence[date | None]) -> Column:
    """Whether ``day`` is one of the dates; None stands for no date."""
    dated = day.isin([d for d in days if d is not None])
    return F.coalesce(dated, F.lit(False)) | day.isNull() if None in days else dated


class DatedTable:
    """A table with one folder per date. Writing replaces the dates that the new rows have, and no others."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def replace(self, df: DataFrame, day: Column) -> None:
        """Put ``df`` in place of all rows of its dates; ``day`` says to which date a row belongs."""
        rows = df.select(*self.schema.fieldNames(), day.alias(DAY_COL))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COL).parquet(self.path)

    def read(self, days: Sequence[date | None] | None = None) -> DataFrame:
        """The rows of some dates (None stands for rows without one), or all; folders of other dates are not read."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(DAY_COL, T.DateType())])).parquet(self.path)
        return (rows if days is None else rows.where(on_days(F.col(DAY_COL), days))).drop(DAY_COL)


class LastState:
    """A small table of which only the newest version is kept.

    Two folders take turns, so the version before a batch stays readable while the batch, or a repeat of it, writes its own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.stored = T.StructType([T.StructField(BATCH_COL, T.LongType()), T.StructField("row", schema)])

    def _turn(self, before: int | None) -> int | None:
        """The folder with the newest version that a batch before ``before`` has left."""
        if not path_exists(self.spark, self.path):
            return None
        rows = self.spark.read.schema(T.StructType([*self.stored.fields, T.StructField("turn", T.IntegerType())])).parquet(self.path)
        return rows.where(F.lit(True) if before is None else F.col(BATCH_COL) < before).agg(F.max_by("turn", BATCH_COL)).first()[0]

    def write(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(F.lit(batch_id).cast("long").alias(BATCH_COL), F.struct(*self.schema.fieldNames()).alias("row"))
        # a row of its own says that the batch was here, even if it left nothing
        mark = self.spark.createDataFrame([(batch_id, None)], self.stored)
        rows.unionByName(mark).write.mode("overwrite").parquet(join_path(self.path, f"turn={1 - (self._turn(batch_id) or 0)}"))

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table that the last batch (before ``before`` when given) left; None if there was none."""
        turn = self._turn(before)
        if turn is None:
            return None
        # only that version's folder is read; the other one may be written meanwhile
        return self.spark.read.schema(self.stored).parquet(join_path(self.path, f"turn={turn}")).where("row is not null").select("row.*")


class KeyedTable(DatedTable):
    """A dated table with one row per key, over a starting table of which only touched dates are ever copied.

    ``day`` gives the date under which a row is stored; it depends on the key alone. Of several rows with a key the first in
    ``order`` stays, and a new one if they are equal in it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], day: Column,
        order: Sequence[Column] = (), base: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys, self.day, self.order = list(keys), day, list(order)
        self.base = (base if base is not None else spark.createDataFrame([], schema)).select(*schema.fieldNames())

    def read(self, days: Sequence[date | None] | None = None) -> DataFrame:
        stored = [None if name.endswith("__") else date.fromisoformat(name.split("=")[1]) for name in folder_entries(self.spark, self.path) if name.startswith(f"{DAY_COL}=")]
        base = self.base if days is None else self.base.where(on_days(self.day, days))
        return super().read(days).unionByName(base.where(~F.coalesce(on_days(self.day, stored), F.lit(False))))

    def merge(self, df: DataFrame, stored: bool = False) -> None:
        """Put the rows of ``df`` in place of those with the same keys, and keep all others.

        ``df`` is read twice, so it is written to a folder first unless it is ``stored`` in one already.
        """
        rows = df.select(*self.schema.fieldNames())
        rows = rows if stored else materialize(rows)
        touched = [r[0] for r in rows.select(self.day.alias(DAY_COL)).distinct().collect()]
        if not touched:
            return
        both = self.read(touched).withColumn("_new", F.lit(False)).unionByName(rows.withColumn("_new", F.lit(True)))
        first = Window.partitionBy(*self.keys).orderBy(*self.order, F.desc("_new"))
        merged = both.withColumn("_n", F.row_number().over(first)).where("_n = 1")
        # the old dates can be read meanwhile: new ones take their places when all of them are written
        self.replace(merged, self.day)


def month_of(day: str) -> Column:
    """The first day of the month of a date or time."""
    return F.trunc(F.to_date(day), "month")


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]
