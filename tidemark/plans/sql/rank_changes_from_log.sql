-- rank_changes_from_log: DuckDB statement of the result, over the tables registered as views.
WITH st AS (SELECT id, symbol, name, current_price, market_cap, market_cap_rank, extracted_at FROM coin_markets WHERE id IS NOT NULL AND extracted_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY last_updated DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST) = 1),
s2 AS (SELECT *, lag(market_cap_rank) OVER w AS p_rank, lag(current_price) OVER w AS p_price, lag(market_cap) OVER w AS p_cap, lag(extracted_at) OVER w AS p_t, min(extracted_at) OVER (PARTITION BY id) AS t1 FROM st WINDOW w AS (PARTITION BY id ORDER BY extracted_at)),
chk AS (SELECT v.coin_id, v.valid_from, s.t1, NOT (v.market_cap_rank IS NOT DISTINCT FROM s.market_cap_rank AND v.price_usd IS NOT DISTINCT FROM s.current_price AND v.market_cap_usd IS NOT DISTINCT FROM s.market_cap) AS diff FROM rank_versions v JOIN s2 s ON v.coin_id = s.id AND s.extracted_at = s.t1 WHERE v.valid_to IS NULL),
opened AS (SELECT * FROM s2 WHERE (p_t IS NOT NULL AND NOT (market_cap_rank IS NOT DISTINCT FROM p_rank AND current_price IS NOT DISTINCT FROM p_price AND market_cap IS NOT DISTINCT FROM p_cap)) OR (p_t IS NULL AND (NOT EXISTS (SELECT 1 FROM chk WHERE chk.coin_id = s2.id) OR EXISTS (SELECT 1 FROM chk WHERE chk.coin_id = s2.id AND chk.diff)))),
newv AS (SELECT id AS coin_id, symbol AS coin_symbol, name AS coin_name, current_price AS price_usd, market_cap AS market_cap_usd, market_cap_rank, extracted_at, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to FROM opened),
ends AS (SELECT c.coin_id, c.valid_from, CASE WHEN c.diff THEN c.t1 ELSE (SELECT min(n.valid_from) FROM newv n WHERE n.coin_id = c.coin_id AND n.valid_from > c.t1) END AS e FROM chk c),
rebuilt AS (SELECT v.coin_id, v.coin_symbol, v.coin_name, v.price_usd, v.market_cap_usd, v.market_cap_rank, v.extracted_at, v.valid_from, coalesce(v.valid_to, (SELECT e FROM ends WHERE ends.coin_id = v.coin_id AND ends.valid_from = v.valid_from)) AS valid_to FROM rank_versions v UNION ALL SELECT * FROM newv),
changes AS (SELECT coin_id, coin_name, coin_symbol, cur AS current_rank, prev AS previous_rank, cur - prev AS rank_change, CASE WHEN cur < prev THEN '📈 UP' WHEN cur > prev THEN '📉 DOWN' ELSE '➡️ UNCHANGED' END AS direction, abs(cur - prev) AS positions_moved, price_usd AS price_at_change, market_cap_usd AS market_cap_at_change, valid_from AS changed_at, valid_to AS valid_until, valid_to IS NULL AS is_current FROM (SELECT *, market_cap_rank AS cur, lag(market_cap_rank) OVER (PARTITION BY coin_id ORDER BY valid_from) AS prev FROM rebuilt) WHERE prev IS NOT NULL)
SELECT * FROM changes
