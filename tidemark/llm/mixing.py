"""Sources mixed to target weights by repeating and thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import parts_between
from tidemark.llm.workspace import saved

WHITE_SPACE = r"[\x20\x09-\x0D]"
#: Draws tried for each source; the one that comes nearest to its target is used.
DRAWS = 32
#: Sources up to which their rates are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(parts_between(text, WHITE_SPACE), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """``source_size`` and ``target`` of each source.

    Targets share the total size by weight. No source is asked for more than ``most_repeats`` times its size; what it
    can't give, the others share by weight: all take one level per weight, the least at which everything is given out.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((number - 1) % len(weights) + 1).cast("int"))
    sources = by_source.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("most"))
    # if the sources with the least room per weight are full, the others share what is left at this level
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everyone = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = sources.withColumn("level", left / open_weight)
    return levels.select(
        "source", "source_size", F.least(F.col("most"), F.col("weight") * F.max("level").over(everyone)).alias("target")
    )


def _chance(row: Column, draw: Column) -> Column:
    """A number from 0 to 1 that row and draw decide."""
    return F.pmod(F.xxhash64(row, draw), F.lit(1 << 30)) / float(1 << 30)


def _with_rates(rows: DataFrame, rates: DataFrame, few: bool) -> DataFrame:
    rates = rates.withColumnRenamed("source", "_of")
    return rows.join(F.broadcast(rates) if few else rates, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of")


def mixed(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3,
    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """``docs`` followed by ``_size``, ``_source_size``, ``_target`` and ``_copies``, the times the mix takes a document.

    Sizes are words. A source's rate is its target over its size; each of its documents is taken ``floor(rate)`` times,
    and once more with the rest of the rate as probability. That draw depends on the row's id and text, so reruns agree
    and equal rows are drawn alike. ``weights`` go to the sources by code point, null last, and repeat. A source
    without words has rate 0. An empty table gives an empty result. The columns of ``docs`` stay as they are, whatever their
    names.
    """
    row = F.xxhash64(F.col(id_column).cast("string"), F.col(text_column).cast("string"))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_document"),
        F.col(source_column).cast("string").alias("_source"), word_count(F.col(text_column)).alias("_size"), row.alias("_row"),
    )
    sizes = saved(rows.select(F.col("_source").alias("source"), F.col("_size").alias("size"), F.col("_row").alias("row")))
    targets = saved(source_targets(sizes, weights, most_repeats))
    few = targets.count() <= MOST_BROADCAST_ROWS
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    known = _with_rates(sizes.withColumnRenamed("source", "_source"), targets, few).withColumn("rest", rate - F.floor(rate))
    drawn = known.groupBy("_source").agg(*(
        F.sum(F.when(_chance(F.col("row"), F.lit(k)) < F.col("rest"), F.col("size")).otherwise(0)).alias(f"d{k}") for k in range(DRAWS)
    ), F.first("rest").alias("rest"), F.sum("size").alias("n"))
    errors = F.array(*(F.struct(F.abs(F.col(f"d{k}") - F.col("rest") * F.col("n")).alias("off"), F.lit(k).alias("draw")) for k in range(DRAWS)))
    rates = saved(
        _with_rates(drawn.select("_source", F.array_min(errors)["draw"].alias("draw")), targets, few)
        .select(F.col("_source").alias("source"), "draw", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), rate.alias("rate"))
    )
    once_more = _chance(F.col("_row"), F.col("draw")) < F.col("rate") - F.floor("rate")
    return _with_rates(rows, rates, few).select("_document.*", "_size", "_source_size", "_target", (F.floor("rate") + once_more.cast("long")).alias("_copies"))


def repeated(taken: DataFrame) -> DataFrame:
    """The rows of ``mixed`` as often as the mix takes them, without the columns it added."""
    *names, copies = [f"c{k}" for k in range(len(taken.columns))]  # documents may have a column of the same name
    each = taken.toDF(*names, copies).where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return each.select(*names[:-3]).toDF(*taken.columns[:-4])
