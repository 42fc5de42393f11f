-- history_gaps: DuckDB statement of the result, over the tables registered as views.
SELECT coin_id, prev + 1 AS gap_start, price_date - 1 AS gap_end, CAST(price_date - prev - 1 AS INTEGER) AS missing_days FROM (SELECT coin_id, price_date, lag(price_date) OVER (PARTITION BY coin_id ORDER BY price_date) AS prev FROM price_history) WHERE price_date - prev > 1
