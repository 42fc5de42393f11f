"""tidemark: crypto-market ELT and analytics on Apache Spark.

Raw poll logs (market snapshots, global totals), a daily price series and a
type-2 rank dimension are turned into latest-state views, valuation ratios,
rolling series metrics, rank movements, dashboard reports and data-quality
results. Everything is a DataFrame transformation, so the same code runs in a
batch job or inside a Structured Streaming ``foreachBatch``.

Sub-packages:

* ``sources``   - fixed table schemas, table loading, JSON payload decoding and
  the small stored-table helpers used by incremental and streaming jobs.
* ``functions`` - column expressions: exact decimal ratios, calendar helpers
  and display formatting.
* ``operators`` - reusable DataFrame operators: latest row per key, skew-safe
  sequence lag, rolling windows, merges, type-2 snapshots, checks.
* ``plans``     - the models, reports, diagnostics and jobs built from them.
* ``streaming`` - continuous ingest and state maintenance.
"""

__version__ = "0.1.0"
