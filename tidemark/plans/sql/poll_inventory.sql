-- poll_inventory: DuckDB statement of the result, over the tables registered as views.
SELECT extracted_at, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coin_markets d WHERE d.extracted_at IS NOT DISTINCT FROM o.extracted_at)) AS n_repeats, count(*) FILTER (WHERE current_price IS NULL) AS null_prices, count(*) FILTER (WHERE market_cap_rank IS NULL) AS null_ranks, count(*) FILTER (WHERE market_cap = 0) AS zero_caps FROM coin_markets o GROUP BY extracted_at
