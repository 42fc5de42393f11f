"""Physical-plan properties: shuffles, pushdown, pruning and the absence of row-at-a-time Python."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tidemark.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_rolling_metrics_shuffle_once(spark):
    plan = _plan(jobs.rolling_metrics(spark, data_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning(coin_id") == 1


def test_latest_row_limits_before_the_shuffle(spark):
    plan = _plan(jobs.latest_markets(spark, data_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2
    assert plan.count("Exchange") == 1


def test_asset_lookup_reaches_the_scan(spark):
    plan = _formatted(jobs.asset_series(spark, data_dir("sf0.01"), coin_id="henafu-token"))
    assert "EqualTo(coin_id,henafu-token)" in plan


def test_unused_columns_are_not_read(spark):
    plan = _formatted(jobs.rank_change_counts(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans and all("coin_symbol" not in s and "market_cap_usd" not in s for s in scans)


@pytest.mark.parametrize(
    "name",
    ["price_history_mart", "asset_performance", "quality_report", "poll_inventory", "decode_markets",
     "ingest_price_history", "performance_asof_global", "top_by_market_cap", "approx_return_quantiles"],
)
def test_no_python_row_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_a_lookup_reads_a_small_share_of_the_stored_mart(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files even for a small table
    try:
        stored = jobs.price_history_mart(spark, data_dir("sf0.01"), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = stored.count()
    for asset in (r.coin_id for r in stored.select("coin_id").distinct().collect()):
        may_hold = 0
        for file in tmp_path.rglob("*.parquet"):
            meta = pq.read_metadata(file)
            groups = [meta.row_group(k) for k in range(meta.num_row_groups)]
            may_hold += sum(g.num_rows for g in groups if g.column(0).statistics.min <= asset <= g.column(0).statistics.max)
        assert may_hold <= rows / 2


def test_only_global_context_is_forced_to_broadcast(spark):
    plan = _formatted(jobs.performance_table(spark, data_dir("sf0.01")))
    assert plan.count("BroadcastNestedLoopJoin") and plan.split("== Physical Plan ==")[1].split("\n\n")[0].count("BroadcastExchange") == 1
