-- rolling_metrics: DuckDB statement of the result, over the tables registered as views.
WITH clean AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at FROM price_history WHERE price_usd IS NOT NULL),
metrics AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, (CASE WHEN (replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(price_usd - lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(price_usd - lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(price_usd - lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 10000 + abs(replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(33,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END) AS daily_return_pct, (CASE WHEN ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) = 0 OR (sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) IS NULL OR ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) < 0) <> (((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) * 100 + abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000)) // (2 * abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS price_7d_avg, (CASE WHEN ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) = 0 OR (sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) IS NULL OR ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) < 0) <> (((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * 100 + abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000)) // (2 * abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS price_30d_avg, round(stddev_samp(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS volatility_7d, round(stddev_samp(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 2) AS volatility_30d, (CASE WHEN ((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) = 0 OR (sum(replace(CAST(CAST(volume_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) IS NULL OR ((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((sum(replace(CAST(CAST(volume_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) < 0) <> (((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(sum(replace(CAST(CAST(volume_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) * 100 + abs((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000)) // (2 * abs((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS volume_7d_avg, CAST(rank() OVER (PARTITION BY coin_id ORDER BY price_usd DESC) AS BIGINT) AS price_rank_desc FROM clean)
SELECT * FROM metrics
