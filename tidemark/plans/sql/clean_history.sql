-- clean_history: DuckDB statement of the result, over the tables registered as views.
WITH clean AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at FROM price_history WHERE price_usd IS NOT NULL)
SELECT * FROM clean
