-- asset_performance: DuckDB statement of the result, over the tables registered as views.
WITH latest AS (SELECT id AS coin_id, symbol AS coin_symbol, name AS coin_name, current_price AS price_usd, market_cap AS market_cap_usd, market_cap_rank AS market_cap_rank, total_volume AS volume_24h_usd, high_24h AS high_24h_usd, low_24h AS low_24h_usd, price_change_24h AS price_change_24h_usd, price_change_pct_24h AS price_change_pct_24h, circulating_supply AS circulating_supply, total_supply AS total_supply, ath AS all_time_high_usd, ath_date AS all_time_high_date, last_updated AS last_updated_at, extracted_at AS extracted_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS FIRST, last_updated DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST) AS rn FROM coin_markets) WHERE rn = 1),
gstat AS (SELECT active_cryptocurrencies, total_market_cap_usd, total_volume_usd, btc_dominance AS btc_dominance_pct, eth_dominance AS eth_dominance_pct, market_cap_change_pct_24h, extracted_at FROM global_stats ORDER BY extracted_at DESC NULLS FIRST LIMIT 1),
analysis AS (SELECT coin_id, coin_symbol, coin_name, price_usd, market_cap_usd, market_cap_rank, volume_24h_usd, high_24h_usd, low_24h_usd, price_change_pct_24h, all_time_high_usd, (CASE WHEN (1000000000000::HUGEINT) = 0 OR (replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL OR (1000000000000::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) <> ((1000000000000::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) * 100 + abs(1000000000000::HUGEINT)) // (2 * abs(1000000000000::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS price_range_24h, (CASE WHEN (replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 100 + abs(replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS volatility_pct_24h, (CASE WHEN (replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 100 + abs(replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS pct_of_ath, (CASE WHEN (replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(volume_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 1)) IS NULL OR (replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(volume_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 1)) < 0) <> ((replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(volume_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 1)) * 10000 + abs(replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(33,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END) AS volume_to_mcap_ratio, extracted_at FROM latest),
perf AS (SELECT c.coin_id, c.coin_symbol, c.coin_name, c.price_usd, c.market_cap_usd, c.market_cap_rank, c.volume_24h_usd, c.price_change_pct_24h, c.price_range_24h, c.volatility_pct_24h, c.pct_of_ath, c.volume_to_mcap_ratio, g.total_market_cap_usd, g.btc_dominance_pct, g.market_cap_change_pct_24h AS global_mcap_change_pct_24h, (CASE WHEN (replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(c.market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(c.market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(c.market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 10000 + abs(replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(33,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END) AS coin_market_dominance_pct, c.extracted_at FROM analysis c CROSS JOIN gstat g)
SELECT * FROM perf
