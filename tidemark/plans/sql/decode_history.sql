-- decode_history: DuckDB statement of the result, over the tables registered as views.
WITH hp AS (SELECT * FROM (SELECT * FROM landed_payloads WHERE kind = 'history' QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY batch_ts) = 1) WHERE (json_valid(body) AND json_type(body) = 'OBJECT')),
pr AS (SELECT payload_id, min(pos) AS pos, ms, arg_max({'v': v}, pos)['v'] AS v FROM (SELECT payload_id, i AS pos, CAST(CAST(json_extract_string(body, '$.prices[' || i || '][0]') AS DECIMAL(38,12)) AS BIGINT) AS ms, CAST(CAST(json_extract_string(body, '$.prices[' || i || '][1]') AS DECIMAL(38,12)) AS DECIMAL(27,12)) AS v FROM hp, range(CAST(coalesce(json_array_length(body, '$.prices'), 0) AS BIGINT)) t(i)) WHERE ms IS NOT NULL GROUP BY payload_id, ms),
ca AS (SELECT payload_id, min(pos) AS pos, ms, arg_max({'v': v}, pos)['v'] AS v FROM (SELECT payload_id, i AS pos, CAST(CAST(json_extract_string(body, '$.market_caps[' || i || '][0]') AS DECIMAL(38,12)) AS BIGINT) AS ms, CAST(CAST(json_extract_string(body, '$.market_caps[' || i || '][1]') AS DECIMAL(38,12)) AS DECIMAL(27,12)) AS v FROM hp, range(CAST(coalesce(json_array_length(body, '$.market_caps'), 0) AS BIGINT)) t(i)) WHERE ms IS NOT NULL GROUP BY payload_id, ms),
vo AS (SELECT payload_id, min(pos) AS pos, ms, arg_max({'v': v}, pos)['v'] AS v FROM (SELECT payload_id, i AS pos, CAST(CAST(json_extract_string(body, '$.total_volumes[' || i || '][0]') AS DECIMAL(38,12)) AS BIGINT) AS ms, CAST(CAST(json_extract_string(body, '$.total_volumes[' || i || '][1]') AS DECIMAL(38,12)) AS DECIMAL(27,12)) AS v FROM hp, range(CAST(coalesce(json_array_length(body, '$.total_volumes'), 0) AS BIGINT)) t(i)) WHERE ms IS NOT NULL GROUP BY payload_id, ms),
points AS (SELECT p.payload_id, hp.coin_id, hp.batch_ts, CAST(p.pos AS INTEGER) AS pos, p.ms AS ts_ms, CAST(DATE '1970-01-01' + CAST(floor(p.ms / 86400000) AS INTEGER) AS DATE) AS price_date, p.v AS price_usd, c.v AS market_cap_usd, vo.v AS volume_usd FROM pr p JOIN hp ON p.payload_id = hp.payload_id LEFT JOIN ca c ON p.payload_id = c.payload_id AND p.ms = c.ms LEFT JOIN vo ON p.payload_id = vo.payload_id AND p.ms = vo.ms)
SELECT payload_id, coin_id, pos, ts_ms, price_date, price_usd, market_cap_usd, volume_usd FROM points
