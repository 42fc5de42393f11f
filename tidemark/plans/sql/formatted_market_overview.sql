-- formatted_market_overview: DuckDB statement of the result, over the tables registered as views.
WITH gstat AS (SELECT active_cryptocurrencies, total_market_cap_usd, total_volume_usd, btc_dominance AS btc_dominance_pct, eth_dominance AS eth_dominance_pct, market_cap_change_pct_24h, extracted_at FROM global_stats ORDER BY extracted_at DESC NULLS FIRST LIMIT 1)
SELECT '$' || format('{:.2f}', CAST(total_market_cap_usd AS DOUBLE) / 1e12) || 'T' AS total_market_cap, format('{:.1f}', CAST(btc_dominance_pct AS DOUBLE)) || '%' AS btc_dominance, format('{:.1f}', CAST(eth_dominance_pct AS DOUBLE)) || '%' AS eth_dominance, format('{:.2f}', CAST(market_cap_change_pct_24h AS DOUBLE)) || '%' AS change_24h FROM gstat
