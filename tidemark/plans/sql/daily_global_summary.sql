-- daily_global_summary: DuckDB statement of the result, over the tables registered as views.
SELECT CAST(extracted_at AS DATE) AS day, count(*) AS polls, arg_min({'c': total_market_cap_usd}, extracted_at)['c'] AS open_cap, arg_max({'c': total_market_cap_usd}, extracted_at)['c'] AS close_cap, min(total_market_cap_usd) AS min_cap, max(total_market_cap_usd) AS max_cap, (CASE WHEN (count(btc_dominance)::HUGEINT * 1000000000000) = 0 OR (sum(replace(CAST(CAST(btc_dominance AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) IS NULL OR (count(btc_dominance)::HUGEINT * 1000000000000) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((sum(replace(CAST(CAST(btc_dominance AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) < 0) <> ((count(btc_dominance)::HUGEINT * 1000000000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(sum(replace(CAST(CAST(btc_dominance AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) * 10000 + abs(count(btc_dominance)::HUGEINT * 1000000000000)) // (2 * abs(count(btc_dominance)::HUGEINT * 1000000000000))) AS DECIMAL(33,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END) AS avg_btc_dominance FROM (SELECT DISTINCT * FROM global_stats WHERE extracted_at IS NOT NULL) GROUP BY day
