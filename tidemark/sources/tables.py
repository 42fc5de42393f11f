"""Reading the stored tables under their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a table root folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table under ``schema``; a path not yet written reads as an empty table.

    The schema is applied, never inferred, so columns, order and types are fixed
    and Parquet projection and filter pushdown still apply.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def raw_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the raw tables (coin_markets, global_stats, price_history)."""
    if name not in schemas.RAW_TABLES:
        raise ValueError(f"not a raw table: {name!r}")
    return read_table(spark, table_path(root, name), schemas.RAW_TABLES[name])


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read any known table under its fixed schema."""
    return read_table(spark, table_path(root, name), schemas.TABLES[name])


class Tables:
    """Lazy access to the tables of one root folder: ``Tables(spark, root).coin_markets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return load(self.spark, self.root, name)
        raise AttributeError(name)
