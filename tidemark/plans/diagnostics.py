"""Data-quality checks and diagnostics.

``quality_report`` runs the declared rules of the warehouse models (not-null,
unique, accepted values) and reports failures per rule. The other functions
are targeted diagnostics of the raw tables: repeated poll rows, rank
collisions, version integrity, history gaps, stale assets and poll inventory.
All are aggregations with map-side partial aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import week_bucket, with_neighbour
from tidemark.plans.models import DIRECTIONS
from tidemark.plans.polls import counted_polls
from tidemark.sources import schemas
from tidemark.sources.store import materialize

#: declared rules: model -> not-null columns
NOT_NULL_RULES: dict[str, tuple[str, ...]] = {
    "latest_markets": ("coin_id", "coin_symbol", "price_usd", "market_cap_rank"),
    "latest_global": ("total_market_cap_usd", "btc_dominance_pct"),
    "clean_history": ("coin_id", "price_date", "price_usd"),
    "asset_performance": ("coin_id", "coin_symbol", "price_usd", "market_cap_rank", "coin_market_dominance_pct"),
    "price_history_mart": ("coin_id", "price_date", "price_usd"),
    "rank_changes": ("coin_id", "changed_at", "current_rank", "direction"),
}
#: declared rules: model -> columns that must be unique
UNIQUE_RULES: dict[str, tuple[str, ...]] = {
    "latest_markets": ("coin_id",),
    "asset_performance": ("coin_id",),
}
#: declared rules: (model, column) -> accepted values
ACCEPTED_VALUES_RULES: dict[tuple[str, str], tuple[str, ...]] = {
    ("rank_changes", "direction"): DIRECTIONS,
}


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Violations of a not-null rule: the rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Violations of a unique rule: non-NULL values seen more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Violations of an accepted-values rule: non-NULL values outside the list, with counts."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)).groupBy(col).count()


def _rule_rows(model: str, rule: str, counts: Mapping[str, Column], df: DataFrame) -> DataFrame:
    """One aggregation over ``df`` producing a (model, column_name, rule, failures) row per entry."""
    agg = df.agg(*[c.alias(f"_f{i}") for i, c in enumerate(counts.values())])
    pairs = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"_f{i}").cast("long").alias("failures"))
        for i, name in enumerate(counts)
    ])
    return agg.select(F.explode(pairs).alias("r")).select(
        F.lit(model).alias("model"), F.col("r.column_name").alias("column_name"), F.lit(rule).alias("rule"),
        F.col("r.failures").alias("failures"),
    )


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared rule: ``model, column_name, rule, failures, passed``."""
    parts = []
    for model, cols in NOT_NULL_RULES.items():
        parts.append(_rule_rows(model, "not_null", {c: F.count_if(F.col(c).isNull()) for c in cols}, models[model]))
    for model, cols in UNIQUE_RULES.items():
        for c in cols:
            dup = check_unique(models[model], c)
            parts.append(_rule_rows(model, "unique", {c: F.count(F.lit(1))}, dup))
    for (model, c), values in ACCEPTED_VALUES_RULES.items():
        bad = models[model].where(F.col(c).isNotNull() & ~F.col(c).isin(*values)).select(c)
        parts.append(_rule_rows(model, "accepted_values", {c: F.count_distinct(c)}, bad))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def counted_failures(df: DataFrame, model: str) -> tuple[DataFrame, Observation]:
    """``df`` unchanged, and what it breaks of the rules that need one row at a time, known once ``df`` has been written."""
    seen = Observation(f"rules-{model}-{uuid.uuid4().hex}")
    counts = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in NOT_NULL_RULES[model]]
    for (of, c), values in ACCEPTED_VALUES_RULES.items():
        if of == model:
            counts.append(F.size(F.collect_set(F.when(~F.col(c).isin(*values), F.col(c)))).alias(f"accepted_values:{c}"))
    return df.observe(seen, *counts), seen


def observed_report(spark: SparkSession, seen: Mapping[str, Observation], stored: Mapping[str, DataFrame]) -> DataFrame:
    """``quality_report`` of models that were counted while they were written; only unique columns are read again."""
    rows = [(model, rule.split(":")[1], rule.split(":")[0], failures) for model, counts in seen.items() for rule, failures in counts.get.items()]
    counted = spark.createDataFrame(rows, "model string, column_name string, rule string, failures long")
    for model, cols in UNIQUE_RULES.items():
        for c in cols:
            counted = counted.unionByName(_rule_rows(model, "unique", {c: F.count(F.lit(1))}, check_unique(stored[model], c)))
    return counted.withColumn("passed", F.col("failures") == 0)


def run_failed(report: DataFrame) -> Column:
    """Scalar expression: whether any rule of a quality report failed."""
    return report.agg(F.max(~F.col("passed"))).scalar()


def null_violations(latest: DataFrame, cols=("coin_symbol", "price_usd", "market_cap_rank")) -> DataFrame:
    """One row per latest-market row and checked column that is NULL."""
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
    return latest.select("coin_id", "extracted_at", F.explode(failing).alias("column_name")).select(
        "coin_id", "column_name", "extracted_at"
    )


def _full_row_counts(markets: DataFrame) -> DataFrame:
    """Distinct full rows with their multiplicity (NULL equal to NULL)."""
    return markets.groupBy(*schemas.COIN_MARKETS.fieldNames()).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_poll_rows(markets: DataFrame) -> DataFrame:
    """(id, poll) pairs with more than one row: how many rows and how many distinct rows."""
    rows = markets.where(F.col("id").isNotNull() & F.col("extracted_at").isNotNull())
    per = _full_row_counts(rows).groupBy("id", "extracted_at").agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    )
    return per.where(F.col("n_rows") > 1)


def poll_inventory(markets: DataFrame) -> DataFrame:
    """Per poll (NULL time forms one group): rows, ids, exact repeats, missing prices and ranks, zero caps."""
    return poll_inventory_from_counts(_full_row_counts(markets))


def poll_inventory_from_counts(full: DataFrame) -> DataFrame:
    """``poll_inventory`` from distinct full rows with their multiplicity in ``_copies``."""
    c = F.col("_copies")
    per_id = full.groupBy("extracted_at", "id").agg(
        F.sum(c).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("current_price").isNull(), c).otherwise(0)).alias("null_prices"),
        F.sum(F.when(F.col("market_cap_rank").isNull(), c).otherwise(0)).alias("null_ranks"),
        F.sum(F.when(F.col("market_cap") == 0, c).otherwise(0)).alias("zero_caps"),
    )
    return per_id.groupBy("extracted_at").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count("id").cast("long").alias("n_ids"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("n_repeats"),
        F.sum("null_prices").cast("long").alias("null_prices"),
        F.sum("null_ranks").cast("long").alias("null_ranks"),
        F.sum("zero_caps").cast("long").alias("zero_caps"),
    )


def poll_row_marks(markets: DataFrame) -> DataFrame:
    """All that ``poll_inventory`` needs of each row, in a few bytes.

    ``row`` is a digest of all values, so exact repeats share it. Price, rank and cap become 0 for zero and 1 for any other number.
    """
    values = F.to_json(F.array(*[F.col(c).cast("string") for c in schemas.COIN_MARKETS.fieldNames()]))
    signs = [(F.col(c) != 0).cast("tinyint").alias(c) for c in ("current_price", "market_cap_rank", "market_cap")]
    return markets.select("extracted_at", "id", F.unhex(F.md5(values)).alias("row"), *signs)


def poll_inventory_from_marks(marks: DataFrame) -> DataFrame:
    """``poll_inventory`` of the rows that ``marks`` were taken from."""
    keys = ["extracted_at", "id", "row", "current_price", "market_cap_rank", "market_cap"]
    return poll_inventory_from_counts(marks.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")))


def rank_collisions(latest: DataFrame) -> DataFrame:
    """Latest-state rows whose non-NULL rank is held by another asset too."""
    held = latest.where(F.col("market_cap_rank").isNotNull()).groupBy("market_cap_rank").agg(F.count(F.lit(1)).alias("holders"))
    return (
        latest.join(held.where(F.col("holders") > 1), "market_cap_rank")
        .select("coin_id", "market_cap_rank", "extracted_at", "holders")
    )


def version_integrity(versions: DataFrame) -> DataFrame:
    """Assets whose versions are not exactly one open, non-inverted, non-overlapping chain."""
    v = with_neighbour(
        versions.where(F.col("coin_id").isNotNull() & F.col("valid_from").isNotNull()),
        ["coin_id"], ["valid_from"], ["valid_from"], "_next", week_bucket("valid_from"), following=True,
    )
    overlap = F.col("_next").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next.valid_from")))
    per = v.groupBy("coin_id").agg(
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
        F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).alias("bad_intervals"),
        F.count_if(overlap).alias("overlaps"),
    )
    return per.where((F.col("open_versions") != 1) | (F.col("bad_intervals") > 0) | (F.col("overlaps") > 0))


def history_gaps(history: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive stored dates of each asset."""
    w = Window.partitionBy("coin_id").orderBy("price_date")
    d = history.where(F.col("coin_id").isNotNull() & F.col("price_date").isNotNull()).select("coin_id", "price_date")
    d = d.withColumn("_prev", F.lag("price_date").over(w))
    gap = F.datediff("price_date", "_prev")
    return d.where(gap > 1).select(
        "coin_id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("price_date", 1).alias("gap_end"),
        (gap - 1).cast("int").alias("missing_days"),
    )


def stale_assets(markets: DataFrame) -> DataFrame:
    """Assets with no row at the last full poll (a poll with at least two distinct ids).

    The log is reduced once to one row per (poll, asset), carrying the asset's
    newest row of that poll; everything else reads that reduced table.
    """
    rows = markets.where(F.col("extracted_at").isNotNull() & F.col("id").isNotNull())
    newest_in_poll = F.max_by(
        F.col("market_cap_rank"),
        F.struct(F.col("last_updated"), *[F.col(c) for c in ("current_price", "market_cap", "market_cap_rank")]),
    )
    polled = materialize(rows.groupBy("extracted_at", "id").agg(newest_in_poll.alias("rank")))
    counted = materialize(counted_polls(polled))
    last_full = counted.where("full").agg(F.max("extracted_at")).scalar()
    total_full = counted.agg(F.max("full_polls")).scalar()
    last = polled.groupBy("id").agg(
        F.max("extracted_at").alias("last_seen_at"), F.max_by("rank", "extracted_at").alias("last_rank")
    )
    present = polled.where(F.col("extracted_at") == last_full).select("id")
    stale = last.join(present, "id", "left_anti").where(last_full.isNotNull())
    # the time an asset was last seen is itself a poll
    return stale.join(counted.withColumnRenamed("extracted_at", "last_seen_at"), "last_seen_at").select(
        F.col("id").alias("coin_id"), "last_seen_at", "last_rank", (total_full - F.col("full_polls")).cast("long").alias("polls_missed"),
    )


def history_coverage(markets: DataFrame, history: DataFrame) -> DataFrame:
    """Per asset in either table: polled or not, and how much daily history it has."""
    polled = markets.where(F.col("id").isNotNull()).select(F.col("id").alias("coin_id")).distinct().withColumn("in_markets", F.lit(True))
    hist = history.where(F.col("coin_id").isNotNull()).groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count("price_usd").alias("priced_rows"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
    )
    j = polled.join(hist, "coin_id", "full")
    return j.select(
        "coin_id",
        F.coalesce("in_markets", F.lit(False)).alias("in_markets"),
        F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
        F.coalesce("priced_rows", F.lit(0)).cast("long").alias("priced_rows"),
        "first_date", "last_date",
    )
