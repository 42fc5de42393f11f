-- current_rankings: DuckDB statement of the result, over the tables registered as views.
SELECT market_cap_rank AS rank, coin_name AS name, coin_symbol AS symbol, price_usd, market_cap_usd, valid_from AS tracked_since, coin_id FROM rank_versions WHERE valid_to IS NULL ORDER BY rank ASC NULLS LAST, coin_id ASC LIMIT 20
