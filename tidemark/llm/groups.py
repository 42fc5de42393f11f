"""Groups of rows handled many at a time inside a task, each of a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workspace import saved

#: Rows up to which a table of group sizes is sent to every executor; a larger one is joined by a shuffle.
MOST_BROADCAST_ROWS = 100_000


def in_blocks(rows: DataFrame, group: str, order: Column, most: int, weight: Column | None = None) -> DataFrame:
    """``rows`` laid out so that every two rows of a group meet in one task, about ``2 * most`` of them at once.

    With a ``weight``, ``most`` bounds the sum of it instead of the rows.

    A larger group is split into blocks, and each pair of blocks becomes a group of its own. New columns: ``_one`` and
    ``_two``, the blocks that meet, and ``_own``, the row's. Rows come sorted by group and blocks within partitions.
    """
    sizes = rows.groupBy(group).agg((F.count("*") if weight is None else F.sum(weight)).alias("_n"))
    large = saved(sizes.where(F.col("_n") > most).select(group, F.ceil(F.col("_n") / most).cast("int").alias("_blocks")))
    few = large.count() <= MOST_BROADCAST_ROWS
    marked = rows.join(F.broadcast(large) if few else large, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    marked = marked.withColumn("_own", F.pmod(F.xxhash64(order), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    met = marked.select("*", other).withColumns({"_one": F.least("_own", "_other"), "_two": F.greatest("_own", "_other")})
    keys = [group, "_one", "_two"]
    return met.drop("_other", "_blocks").repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows as tables that end with a group, and where each group starts, with the end of the last."""
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        columns = [table[k].combine_chunks().to_numpy(zero_copy_only=False) for k in keys]
        changed = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        return np.concatenate(([0], np.flatnonzero(changed) + 1))

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        at = starts(table)
        if at[-1]:
            yield table.slice(0, at[-1]).combine_chunks(), at
        held = table.slice(at[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table.combine_chunks(), np.array([0, table.num_rows])
