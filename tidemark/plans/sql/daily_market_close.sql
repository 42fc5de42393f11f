-- daily_market_close: DuckDB statement of the result, over the tables registered as views.
SELECT id AS coin_id, day, arg_max({'p': current_price}, ord)['p'] AS close_price, arg_max({'c': market_cap}, ord)['c'] AS market_cap, arg_max({'r': market_cap_rank}, ord)['r'] AS market_cap_rank, max(current_price) AS day_high, min(current_price) AS day_low, count(DISTINCT extracted_at) AS polls FROM (SELECT *, CAST(extracted_at AS DATE) AS day, (extracted_at, coalesce(last_updated, TIMESTAMP '0001-01-01'), coalesce(current_price, -1), coalesce(market_cap, -1), coalesce(market_cap_rank, -1)) AS ord FROM coin_markets WHERE extracted_at IS NOT NULL) GROUP BY id, day
