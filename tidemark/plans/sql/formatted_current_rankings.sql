-- formatted_current_rankings: DuckDB statement of the result, over the tables registered as views.
SELECT market_cap_rank AS rank, coin_name AS name, coin_symbol AS symbol, '$' || format('{:,.2f}', CAST(price_usd AS DOUBLE)) AS price_usd, '$' || format('{:.1f}', CAST(market_cap_usd AS DOUBLE) / 1e9) || 'B' AS market_cap_usd, strftime(valid_from, '%Y-%m-%d') AS tracked_since, coin_id FROM rank_versions WHERE valid_to IS NULL ORDER BY rank ASC NULLS LAST, coin_id ASC LIMIT 20
