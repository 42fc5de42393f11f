-- dedupe_market_log: DuckDB statement of the result, over the tables registered as views.
SELECT DISTINCT * FROM coin_markets
