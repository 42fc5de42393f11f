-- latest_markets: DuckDB statement of the result, over the tables registered as views.
WITH latest AS (SELECT id AS coin_id, symbol AS coin_symbol, name AS coin_name, current_price AS price_usd, market_cap AS market_cap_usd, market_cap_rank AS market_cap_rank, total_volume AS volume_24h_usd, high_24h AS high_24h_usd, low_24h AS low_24h_usd, price_change_24h AS price_change_24h_usd, price_change_pct_24h AS price_change_pct_24h, circulating_supply AS circulating_supply, total_supply AS total_supply, ath AS all_time_high_usd, ath_date AS all_time_high_date, last_updated AS last_updated_at, extracted_at AS extracted_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS FIRST, last_updated DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST) AS rn FROM coin_markets) WHERE rn = 1)
SELECT * FROM latest
