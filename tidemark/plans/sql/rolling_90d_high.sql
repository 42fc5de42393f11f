-- rolling_90d_high: DuckDB statement of the result, over the tables registered as views.
WITH clean AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at FROM price_history WHERE price_usd IS NOT NULL)
SELECT coin_id, price_date, price_usd, high_90d, price_usd = high_90d AS is_high, (CASE WHEN (replace(CAST(CAST(high_90d AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(price_usd - high_90d AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(high_90d AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(price_usd - high_90d AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(high_90d AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(price_usd - high_90d AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 100 + abs(replace(CAST(CAST(high_90d AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(high_90d AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS pct_from_high FROM (SELECT *, max(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW) AS high_90d FROM clean)
