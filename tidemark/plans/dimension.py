"""The stored rank dimension and the rank changes that follow from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import snapshots_delta
from tidemark.plans import marts, models
from tidemark.sources import schemas
from tidemark.sources.store import KeyedTable, LastState, join_path, materialize, month_of

VERSION_KEYS = ["coin_id", "valid_from"]
#: versions that know the rank of the one before them
LINKED_VERSIONS = T.StructType([*schemas.RANK_VERSIONS.fields, T.StructField("previous_rank", T.IntegerType())])


def newest_versions(versions: DataFrame) -> DataFrame:
    """What later snapshots can still concern: open versions and the last version of each asset."""
    last = Window.partitionBy("coin_id").orderBy(F.desc("valid_from"))
    numbered = versions.withColumn("_n", F.row_number().over(last))
    return numbered.where((F.col("_n") == 1) | F.col("valid_to").isNull()).drop("_n")


class RankDimension:
    """Versions and rank changes under a folder, started from the versions ``start``.

    A batch of snapshots reads each asset's newest versions only, and writes the months in which versions open or close.
    """

    def __init__(self, spark: SparkSession, out_dir: str, start: DataFrame):
        self.start = start
        self.versions = KeyedTable(spark, join_path(out_dir, "rank_versions"), schemas.RANK_VERSIONS, VERSION_KEYS, month_of("valid_from"), base=start)
        self.changes = marts.rank_change_table(spark, join_path(out_dir, "rank_changes"), base=models.rank_changes(start))
        self.newest = LastState(spark, join_path(out_dir, "newest_versions"), LINKED_VERSIONS)

    def advance(self, states: DataFrame, batch: int) -> DataFrame:
        """Take snapshots of ``states`` (see ``snapshots_delta``); returns the versions they open or close, with previous ranks."""
        before = self.newest.read(before=batch)
        before = materialize(newest_versions(models.with_previous_rank(self.start)) if before is None else before)
        delta = materialize(snapshots_delta(before.drop("previous_rank"), states))
        known = before.select(*VERSION_KEYS, F.col("previous_rank").alias("_known"), F.lit(True).alias("_old"))
        untouched = before.join(delta.select(*VERSION_KEYS), VERSION_KEYS, "left_anti")
        # an old version keeps its previous rank; a new one follows the version before it
        both = models.with_previous_rank(untouched.drop("previous_rank").unionByName(delta)).join(known, VERSION_KEYS, "left")
        both = materialize(both.withColumn("previous_rank", F.when(F.col("_old"), F.col("_known")).otherwise(F.col("previous_rank"))).drop("_known", "_old"))
        changed = both.join(delta.select(*VERSION_KEYS), VERSION_KEYS, "left_semi")
        self.versions.merge(delta, stored=True)
        self.changes.merge(models.rank_movements(changed))
        self.newest.write(newest_versions(both), batch)
        return changed
