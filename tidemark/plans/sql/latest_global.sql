-- latest_global: DuckDB statement of the result, over the tables registered as views.
WITH gstat AS (SELECT active_cryptocurrencies, total_market_cap_usd, total_volume_usd, btc_dominance AS btc_dominance_pct, eth_dominance AS eth_dominance_pct, market_cap_change_pct_24h, extracted_at FROM global_stats ORDER BY extracted_at DESC NULLS FIRST LIMIT 1)
SELECT * FROM gstat
