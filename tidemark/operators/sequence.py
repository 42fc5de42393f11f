"""Previous / next row within a key's sequence, safe against hot keys.

A plain ``lag(...).over(Window.partitionBy(key).orderBy(t))`` sends every row
of a key to one task. In the market poll log one asset can hold a large share
of all rows (single-asset watch polls), so that task would hold it all.

``with_neighbour`` partitions by ``(key, bucket)`` instead, where the bucket is
a coarse, order-preserving function of the ordering column (a week of the
poll time by default). Inside a bucket the neighbour is an ordinary ``lag``.
The first row of a bucket takes the last row of the nearest earlier non-empty
bucket, found from a per-bucket aggregate that is tiny next to the data (one
row per key and bucket). The work per task is bounded by the bucket size, not
the key size, and the result equals the plain window. The input is read by
two branches (the window and the per-bucket aggregate), so callers materialize
an input that is costly to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def week_bucket(ts_col: str) -> Column:
    """Default bucket: the wall-clock week of a ``timestamp_ntz``, as a sortable long (no time zone involved)."""
    return F.floor(F.unix_date(F.to_date(F.col(ts_col).cast("timestamp_ntz"))) / F.lit(7)).cast("long")


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    out: str,
    bucket: Column,
    following: bool = False,
) -> DataFrame:
    """Add struct column ``out`` holding ``cols`` of the previous row of the same key.

    ``order`` columns must be non-NULL and unique within a key; ``bucket`` must
    be non-decreasing in ``order``. With ``following=True`` the next row is
    taken instead. ``out`` is NULL when there is no such row.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    val = F.struct(*[F.col(c) for c in cols])
    ordk = F.struct(*[F.col(c) for c in order])
    base = df.withColumn("_nb_b", bucket)
    sort = [F.col(c).desc() if following else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys, "_nb_b").orderBy(*sort)
    d = base.withColumn(out, F.lag(val).over(w))

    edge = (F.min_by if following else F.max_by)(val, ordk)
    per_bucket = base.groupBy(*keys, "_nb_b").agg(edge.alias("_nb_edge"))
    wb = Window.partitionBy(*keys).orderBy(F.col("_nb_b").desc() if following else F.col("_nb_b").asc())
    carry = per_bucket.withColumn("_nb_carry", F.lag("_nb_edge").over(wb)).select(*keys, "_nb_b", "_nb_carry")

    res = d.join(carry, keys + ["_nb_b"], "left")
    return res.withColumn(out, F.coalesce(F.col(out), F.col("_nb_carry"))).drop("_nb_b", "_nb_carry")
