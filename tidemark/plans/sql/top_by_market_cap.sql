-- top_by_market_cap: DuckDB statement of the result, over the tables registered as views.
SELECT extracted_at, CAST(pos AS INTEGER) AS pos, id, market_cap, current_price FROM (SELECT *, row_number() OVER (PARTITION BY extracted_at ORDER BY market_cap DESC, id ASC, current_price DESC NULLS LAST) AS pos FROM (SELECT DISTINCT * FROM coin_markets) WHERE extracted_at IS NOT NULL AND market_cap IS NOT NULL) WHERE pos <= 20
