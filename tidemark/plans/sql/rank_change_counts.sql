-- rank_change_counts: DuckDB statement of the result, over the tables registered as views.
WITH changes AS (SELECT coin_id, coin_name, coin_symbol, cur AS current_rank, prev AS previous_rank, cur - prev AS rank_change, CASE WHEN cur < prev THEN '📈 UP' WHEN cur > prev THEN '📉 DOWN' ELSE '➡️ UNCHANGED' END AS direction, abs(cur - prev) AS positions_moved, price_usd AS price_at_change, market_cap_usd AS market_cap_at_change, valid_from AS changed_at, valid_to AS valid_until, valid_to IS NULL AS is_current FROM (SELECT *, market_cap_rank AS cur, lag(market_cap_rank) OVER (PARTITION BY coin_id ORDER BY valid_from) AS prev FROM rank_versions) WHERE prev IS NOT NULL)
SELECT coin_id, count(*) AS changes, count(*) FILTER (WHERE direction = '📈 UP') AS ups, count(*) FILTER (WHERE direction = '📉 DOWN') AS downs, count(*) FILTER (WHERE direction = '➡️ UNCHANGED') AS unchanged, CAST(coalesce(sum(rank_change), 0) AS BIGINT) AS net_positions, max(positions_moved) AS largest_move FROM changes GROUP BY coin_id
