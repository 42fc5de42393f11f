-- performance_asof_global: DuckDB statement of the result, over the tables registered as views.
WITH latest AS (SELECT id AS coin_id, symbol AS coin_symbol, name AS coin_name, current_price AS price_usd, market_cap AS market_cap_usd, market_cap_rank AS market_cap_rank, total_volume AS volume_24h_usd, high_24h AS high_24h_usd, low_24h AS low_24h_usd, price_change_24h AS price_change_24h_usd, price_change_pct_24h AS price_change_pct_24h, circulating_supply AS circulating_supply, total_supply AS total_supply, ath AS all_time_high_usd, ath_date AS all_time_high_date, last_updated AS last_updated_at, extracted_at AS extracted_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS FIRST, last_updated DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST) AS rn FROM coin_markets) WHERE rn = 1)
SELECT l.coin_id, l.market_cap_usd, l.extracted_at AS asset_extracted_at, g.extracted_at AS global_extracted_at, g.total_market_cap_usd, g.btc_dominance AS btc_dominance_pct, (CASE WHEN (replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(l.market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(l.market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(l.market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 10000 + abs(replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(33,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END) AS coin_market_dominance_pct FROM latest l ASOF LEFT JOIN (SELECT * FROM global_stats WHERE extracted_at IS NOT NULL) g ON l.extracted_at >= g.extracted_at
