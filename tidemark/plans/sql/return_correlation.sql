-- return_correlation: DuckDB statement of the result, over the tables registered as views.
WITH clean AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at FROM price_history WHERE price_usd IS NOT NULL)
, r AS (SELECT coin_id, price_date, CAST(price_usd - prev AS DOUBLE) / CAST(nullif(prev, 0) AS DOUBLE) AS ret FROM (SELECT *, lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS prev FROM clean) WHERE coin_id IN (SELECT id FROM coin_markets)), p AS (SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, a.ret AS x, b.ret AS y FROM r a JOIN r b ON a.price_date = b.price_date AND a.coin_id < b.coin_id WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL) SELECT coin_a, coin_b, count(*) AS n_days, CASE WHEN var_samp(x) = 0 OR var_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS corr FROM p GROUP BY coin_a, coin_b HAVING count(*) >= 2
