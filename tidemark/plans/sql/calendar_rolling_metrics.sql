-- calendar_rolling_metrics: DuckDB statement of the result, over the tables registered as views.
WITH clean AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at FROM price_history WHERE price_usd IS NOT NULL)
SELECT coin_id, price_date, price_usd, (CASE WHEN ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) = 0 OR (sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)) IS NULL OR ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)) < 0) <> (((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)) * 100 + abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000)) // (2 * abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS avg_7d, (CASE WHEN ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) = 0 OR (sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)) IS NULL OR ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)) < 0) <> (((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)) * 100 + abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000)) // (2 * abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS avg_30d, round(stddev_samp(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW), 2) AS vol_7d, round(stddev_samp(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW), 2) AS vol_30d, count(*) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rows_7d, count(*) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS rows_30d FROM clean
