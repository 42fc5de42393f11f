-- max_drawdown: DuckDB statement of the result, over the tables registered as views.
WITH clean AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at FROM price_history WHERE price_usd IS NOT NULL)
, r AS (SELECT *, max(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM clean), d AS (SELECT *, CASE WHEN peak <> 0 THEN 1 END AS ok FROM r), t AS (SELECT coin_id, price_date AS trough_date, price_usd AS tp, peak AS tpk FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY (replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 1000000000000000000) // replace(CAST(CAST(x.pk AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT ASC, price_date ASC) AS rn FROM (SELECT d.*, d.peak AS pk FROM d WHERE ok = 1) x) WHERE rn = 1) SELECT a.coin_id, (CASE WHEN (replace(CAST(CAST(t.tpk AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(t.tp - t.tpk AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(t.tpk AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(t.tp - t.tpk AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(t.tpk AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(t.tp - t.tpk AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 100 + abs(replace(CAST(CAST(t.tpk AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(t.tpk AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS max_drawdown_pct, (SELECT min(price_date) FROM clean c WHERE c.coin_id = a.coin_id AND c.price_date <= t.trough_date AND c.price_usd = t.tpk) AS peak_date, t.trough_date FROM (SELECT DISTINCT coin_id FROM clean) a LEFT JOIN t ON a.coin_id = t.coin_id
