-- history_backfill_universe: DuckDB statement of the result, over the tables registered as views.
SELECT u.coin_id, CAST(d AS DATE) AS missing_date FROM (SELECT DISTINCT id AS coin_id FROM coin_markets WHERE id IS NOT NULL ORDER BY coin_id LIMIT 5) u, (SELECT CAST(max(extracted_at) AS DATE) AS e FROM coin_markets) m, generate_series(m.e - INTERVAL 89 DAYS, m.e, INTERVAL 1 DAY) t(d) WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.coin_id = u.coin_id AND h.price_date = CAST(d AS DATE) AND h.price_usd IS NOT NULL)
