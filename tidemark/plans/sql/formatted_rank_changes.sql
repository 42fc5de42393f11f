-- formatted_rank_changes: DuckDB statement of the result, over the tables registered as views.
WITH changes AS (SELECT coin_id, coin_name, coin_symbol, cur AS current_rank, prev AS previous_rank, cur - prev AS rank_change, CASE WHEN cur < prev THEN '📈 UP' WHEN cur > prev THEN '📉 DOWN' ELSE '➡️ UNCHANGED' END AS direction, abs(cur - prev) AS positions_moved, price_usd AS price_at_change, market_cap_usd AS market_cap_at_change, valid_from AS changed_at, valid_to AS valid_until, valid_to IS NULL AS is_current FROM (SELECT *, market_cap_rank AS cur, lag(market_cap_rank) OVER (PARTITION BY coin_id ORDER BY valid_from) AS prev FROM rank_versions) WHERE prev IS NOT NULL),
recent AS (SELECT changed_at, coin_name AS coin, coin_symbol AS symbol, previous_rank, current_rank, direction, positions_moved, price_at_change, coin_id FROM changes WHERE is_current ORDER BY changed_at DESC, coin_id ASC LIMIT 50)
SELECT strftime(changed_at, '%Y-%m-%d %H:%M') AS changed_at, coin, symbol, previous_rank, current_rank, direction, positions_moved, '$' || format('{:,.2f}', CAST(price_at_change AS DOUBLE)) AS price_at_change, coin_id FROM recent
