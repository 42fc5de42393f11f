-- quality_report: DuckDB statement of the result, over the tables registered as views.
WITH latest AS (SELECT id AS coin_id, symbol AS coin_symbol, name AS coin_name, current_price AS price_usd, market_cap AS market_cap_usd, market_cap_rank AS market_cap_rank, total_volume AS volume_24h_usd, high_24h AS high_24h_usd, low_24h AS low_24h_usd, price_change_24h AS price_change_24h_usd, price_change_pct_24h AS price_change_pct_24h, circulating_supply AS circulating_supply, total_supply AS total_supply, ath AS all_time_high_usd, ath_date AS all_time_high_date, last_updated AS last_updated_at, extracted_at AS extracted_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS FIRST, last_updated DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST) AS rn FROM coin_markets) WHERE rn = 1),
gstat AS (SELECT active_cryptocurrencies, total_market_cap_usd, total_volume_usd, btc_dominance AS btc_dominance_pct, eth_dominance AS eth_dominance_pct, market_cap_change_pct_24h, extracted_at FROM global_stats ORDER BY extracted_at DESC NULLS FIRST LIMIT 1),
clean AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at FROM price_history WHERE price_usd IS NOT NULL),
analysis AS (SELECT coin_id, coin_symbol, coin_name, price_usd, market_cap_usd, market_cap_rank, volume_24h_usd, high_24h_usd, low_24h_usd, price_change_pct_24h, all_time_high_usd, (CASE WHEN (1000000000000::HUGEINT) = 0 OR (replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL OR (1000000000000::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) <> ((1000000000000::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) * 100 + abs(1000000000000::HUGEINT)) // (2 * abs(1000000000000::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS price_range_24h, (CASE WHEN (replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(high_24h_usd - low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 100 + abs(replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(low_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS volatility_pct_24h, (CASE WHEN (replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 100 + abs(replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS pct_of_ath, (CASE WHEN (replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(volume_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 1)) IS NULL OR (replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(volume_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 1)) < 0) <> ((replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(volume_24h_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 1)) * 10000 + abs(replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(33,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END) AS volume_to_mcap_ratio, extracted_at FROM latest),
perf AS (SELECT c.coin_id, c.coin_symbol, c.coin_name, c.price_usd, c.market_cap_usd, c.market_cap_rank, c.volume_24h_usd, c.price_change_pct_24h, c.price_range_24h, c.volatility_pct_24h, c.pct_of_ath, c.volume_to_mcap_ratio, g.total_market_cap_usd, g.btc_dominance_pct, g.market_cap_change_pct_24h AS global_mcap_change_pct_24h, (CASE WHEN (replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(c.market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(c.market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(c.market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 10000 + abs(replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(g.total_market_cap_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(33,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END) AS coin_market_dominance_pct, c.extracted_at FROM analysis c CROSS JOIN gstat g),
metrics AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, (CASE WHEN (replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(price_usd - lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(price_usd - lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(price_usd - lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 10000 + abs(replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(33,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END) AS daily_return_pct, (CASE WHEN ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) = 0 OR (sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) IS NULL OR ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) < 0) <> (((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) * 100 + abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000)) // (2 * abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS price_7d_avg, (CASE WHEN ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) = 0 OR (sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) IS NULL OR ((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) < 0) <> (((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(sum(replace(CAST(CAST(price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * 100 + abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000)) // (2 * abs((count(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS price_30d_avg, round(stddev_samp(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS volatility_7d, round(stddev_samp(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 2) AS volatility_30d, (CASE WHEN ((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) = 0 OR (sum(replace(CAST(CAST(volume_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) IS NULL OR ((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((sum(replace(CAST(CAST(volume_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) < 0) <> (((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(sum(replace(CAST(CAST(volume_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) * 100 + abs((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000)) // (2 * abs((count(volume_usd) OVER (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::HUGEINT * 1000000000000))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS volume_7d_avg, CAST(rank() OVER (PARTITION BY coin_id ORDER BY price_usd DESC) AS BIGINT) AS price_rank_desc FROM clean),
mart AS (SELECT h.coin_id, c.coin_symbol, c.coin_name, h.price_date, h.price_usd, h.market_cap_usd, h.volume_usd, h.daily_return_pct, h.price_7d_avg, h.price_30d_avg, h.volatility_7d, h.volatility_30d, h.volume_7d_avg, h.price_rank_desc, coalesce(h.price_rank_desc = 1, false) AS is_90d_high, (CASE WHEN (replace(CAST(CAST(max(h.price_usd) OVER (PARTITION BY h.coin_id) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(h.price_usd - max(h.price_usd) OVER (PARTITION BY h.coin_id) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(max(h.price_usd) OVER (PARTITION BY h.coin_id) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(h.price_usd - max(h.price_usd) OVER (PARTITION BY h.coin_id) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(max(h.price_usd) OVER (PARTITION BY h.coin_id) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(h.price_usd - max(h.price_usd) OVER (PARTITION BY h.coin_id) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 100 + abs(replace(CAST(CAST(max(h.price_usd) OVER (PARTITION BY h.coin_id) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(max(h.price_usd) OVER (PARTITION BY h.coin_id) AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS pct_from_90d_high, (CASE WHEN (replace(CAST(CAST(c.all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(h.price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(c.all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(h.price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(c.all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(h.price_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 100 + abs(replace(CAST(CAST(c.all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(c.all_time_high_usd AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END) AS pct_of_ath FROM metrics h LEFT JOIN latest c ON h.coin_id = c.coin_id),
changes AS (SELECT coin_id, coin_name, coin_symbol, cur AS current_rank, prev AS previous_rank, cur - prev AS rank_change, CASE WHEN cur < prev THEN '📈 UP' WHEN cur > prev THEN '📉 DOWN' ELSE '➡️ UNCHANGED' END AS direction, abs(cur - prev) AS positions_moved, price_usd AS price_at_change, market_cap_usd AS market_cap_at_change, valid_from AS changed_at, valid_to AS valid_until, valid_to IS NULL AS is_current FROM (SELECT *, market_cap_rank AS cur, lag(market_cap_rank) OVER (PARTITION BY coin_id ORDER BY valid_from) AS prev FROM rank_versions) WHERE prev IS NOT NULL)
SELECT model, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (SELECT 'latest_markets' AS model, 'coin_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM latest UNION ALL SELECT 'latest_markets' AS model, 'coin_symbol' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coin_symbol IS NULL) AS failures FROM latest UNION ALL SELECT 'latest_markets' AS model, 'price_usd' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price_usd IS NULL) AS failures FROM latest UNION ALL SELECT 'latest_markets' AS model, 'market_cap_rank' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE market_cap_rank IS NULL) AS failures FROM latest UNION ALL SELECT 'latest_global' AS model, 'total_market_cap_usd' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_market_cap_usd IS NULL) AS failures FROM gstat UNION ALL SELECT 'latest_global' AS model, 'btc_dominance_pct' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE btc_dominance_pct IS NULL) AS failures FROM gstat UNION ALL SELECT 'clean_history' AS model, 'coin_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM clean UNION ALL SELECT 'clean_history' AS model, 'price_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price_date IS NULL) AS failures FROM clean UNION ALL SELECT 'clean_history' AS model, 'price_usd' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price_usd IS NULL) AS failures FROM clean UNION ALL SELECT 'asset_performance' AS model, 'coin_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM perf UNION ALL SELECT 'asset_performance' AS model, 'coin_symbol' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coin_symbol IS NULL) AS failures FROM perf UNION ALL SELECT 'asset_performance' AS model, 'price_usd' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price_usd IS NULL) AS failures FROM perf UNION ALL SELECT 'asset_performance' AS model, 'market_cap_rank' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE market_cap_rank IS NULL) AS failures FROM perf UNION ALL SELECT 'asset_performance' AS model, 'coin_market_dominance_pct' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coin_market_dominance_pct IS NULL) AS failures FROM perf UNION ALL SELECT 'price_history_mart' AS model, 'coin_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM mart UNION ALL SELECT 'price_history_mart' AS model, 'price_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price_date IS NULL) AS failures FROM mart UNION ALL SELECT 'price_history_mart' AS model, 'price_usd' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price_usd IS NULL) AS failures FROM mart UNION ALL SELECT 'rank_changes' AS model, 'coin_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM changes UNION ALL SELECT 'rank_changes' AS model, 'changed_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE changed_at IS NULL) AS failures FROM changes UNION ALL SELECT 'rank_changes' AS model, 'current_rank' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE current_rank IS NULL) AS failures FROM changes UNION ALL SELECT 'rank_changes' AS model, 'direction' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE direction IS NULL) AS failures FROM changes UNION ALL SELECT 'latest_markets', 'coin_id', 'unique', count(*) FROM (SELECT coin_id FROM latest WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING count(*) > 1) UNION ALL SELECT 'asset_performance', 'coin_id', 'unique', count(*) FROM (SELECT coin_id FROM perf WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING count(*) > 1) UNION ALL SELECT 'rank_changes', 'direction', 'accepted_values', count(DISTINCT direction) FROM changes WHERE direction IS NOT NULL AND direction NOT IN ('📈 UP', '📉 DOWN', '➡️ UNCHANGED'))
