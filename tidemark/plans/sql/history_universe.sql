-- history_universe: DuckDB statement of the result, over the tables registered as views.
SELECT DISTINCT id AS coin_id FROM coin_markets WHERE id IS NOT NULL ORDER BY coin_id LIMIT 5
