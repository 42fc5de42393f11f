-- history_coverage: DuckDB statement of the result, over the tables registered as views.
SELECT coalesce(m.coin_id, h.coin_id) AS coin_id, m.coin_id IS NOT NULL AS in_markets, coalesce(h.history_rows, 0) AS history_rows, coalesce(h.priced_rows, 0) AS priced_rows, h.first_date, h.last_date FROM (SELECT DISTINCT id AS coin_id FROM coin_markets WHERE id IS NOT NULL) m FULL OUTER JOIN (SELECT coin_id, count(*) AS history_rows, count(price_usd) AS priced_rows, min(price_date) AS first_date, max(price_date) AS last_date FROM price_history WHERE coin_id IS NOT NULL GROUP BY coin_id) h ON m.coin_id = h.coin_id
