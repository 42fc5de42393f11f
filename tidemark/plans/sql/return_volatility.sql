-- return_volatility: DuckDB statement of the result, over the tables registered as views.
WITH clean AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at FROM price_history WHERE price_usd IS NOT NULL)
SELECT coin_id, price_date, ret AS daily_return, stddev_samp(ret) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ret_vol_7d, stddev_samp(ret) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ret_vol_30d FROM (SELECT *, 100 * CAST(price_usd - lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DOUBLE) / CAST(nullif(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date), 0) AS DOUBLE) AS ret FROM clean)
