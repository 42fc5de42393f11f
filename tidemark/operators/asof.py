"""As-of lookup: for each time on the left, the newest right row at or before it.

Spark has no as-of join. A range join on the raw times would compare every
left time with every right row. Instead the right side is bucketed by
calendar day: a left time looks among the right rows of its own day (an
equi-join on the day, then a time filter) and otherwise falls back to the last
right row of the nearest earlier day, read from a per-day carry table. The
carry table has one row per calendar day of the right side, so its window is
small whatever the size of the tables. Left times are de-duplicated before the lookup and joined
back, so left rows never need a surrogate key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import day_of
from tidemark.sources.store import materialize


def asof_lookup(left: DataFrame, left_ts: str, right: DataFrame, right_ts: str, right_cols: Sequence[str], out: str) -> DataFrame:
    """``left`` plus struct ``out`` = (``right_ts`` as ``at``, ``right_cols``) of the newest right row
    with ``right_ts <= left_ts``; NULL when there is none. Ties on ``right_ts`` pick any one row."""
    left = materialize(left)
    rv = F.struct(F.col(right_ts).alias("at"), *[F.col(c) for c in right_cols])
    r = right.where(F.col(right_ts).isNotNull()).select(day_of(F.col(right_ts)).alias("_d"), F.col(right_ts).alias("_rt"), rv.alias("_rv"))
    times = left.select(F.col(left_ts).alias("_lt")).where(F.col("_lt").isNotNull()).distinct()
    times = materialize(times.withColumn("_d", day_of(F.col("_lt"))))

    same_day = (
        times.join(r, "_d")
        .where(F.col("_rt") <= F.col("_lt"))
        .groupBy("_lt")
        .agg(F.max_by("_rv", "_rt").alias("_same"))
    )

    per_day = r.groupBy("_d").agg(F.max_by("_rv", "_rt").alias("_last"))
    # the carry table spans the right side's days only, so an outlying left time cannot inflate it
    bounds = per_day.agg(F.min("_d").alias("lo"), F.max("_d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", F.date_add("hi", 1))).alias("_d"))
    carry = (
        calendar.join(per_day, "_d", "left")
        .withColumn(
            "_before",
            F.last("_last", ignorenulls=True).over(Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_d", "_before")
    )
    hi = bounds.select("hi").scalar()
    times = times.withColumn("_cd", F.when(F.col("_d") > hi, F.date_add(hi, 1)).otherwise(F.col("_d")))
    found = (
        times.join(same_day, "_lt", "left")
        .join(carry.withColumnRenamed("_d", "_cd"), "_cd", "left")
        .select("_lt", F.coalesce("_same", "_before").alias(out))
    )
    return left.join(found, left[left_ts] == found["_lt"], "left").drop("_lt")
