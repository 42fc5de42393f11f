-- versions_as_of: DuckDB statement of the result, over the tables registered as views.
SELECT coin_id, coin_name, market_cap_rank, price_usd, market_cap_usd, valid_from, valid_to FROM rank_versions WHERE valid_from <= TIMESTAMP '2026-04-01 00:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-04-01 00:00:00')
