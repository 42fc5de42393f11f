-- snapshot_rank_versions: DuckDB statement of the result, over the tables registered as views.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS FIRST, last_updated DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST) AS rn FROM coin_markets) WHERE rn = 1),
bt AS (SELECT max(extracted_at) AS t FROM coin_markets),
chk AS (SELECT v.coin_id, v.valid_from, NOT (v.market_cap_rank IS NOT DISTINCT FROM c.market_cap_rank AND v.price_usd IS NOT DISTINCT FROM c.current_price AND v.market_cap_usd IS NOT DISTINCT FROM c.market_cap) AS diff FROM rank_versions v JOIN cur c ON v.coin_id = c.id WHERE v.valid_to IS NULL)
SELECT v.coin_id, v.coin_symbol, v.coin_name, v.price_usd, v.market_cap_usd, v.market_cap_rank, v.extracted_at, v.valid_from, CASE WHEN v.valid_to IS NULL AND EXISTS (SELECT 1 FROM chk WHERE chk.coin_id = v.coin_id AND chk.valid_from = v.valid_from AND chk.diff) THEN (SELECT t FROM bt) ELSE v.valid_to END AS valid_to FROM rank_versions v UNION ALL SELECT c.id, c.symbol, c.name, c.current_price, c.market_cap, c.market_cap_rank, c.extracted_at, (SELECT t FROM bt), CAST(NULL AS TIMESTAMP) FROM cur c WHERE NOT EXISTS (SELECT 1 FROM chk WHERE chk.coin_id = c.id) OR EXISTS (SELECT 1 FROM chk WHERE chk.coin_id = c.id AND chk.diff)
