-- ingest_market_polls: DuckDB statement of the result, over the tables registered as views.
WITH reasoned AS (SELECT payload_id, kind, coin_id, batch_ts, raw AS body, CASE WHEN kind IS NULL OR kind NOT IN ('markets', 'global', 'history') THEN 'unknown_kind' WHEN kind = 'markets' AND NOT (json_valid(body) AND json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)) THEN 'bad_json' WHEN kind = 'markets' AND NOT coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: list_has_all(json_keys(x), ['id', 'symbol', 'name', 'current_price', 'market_cap', 'market_cap_rank', 'total_volume', 'high_24h', 'low_24h', 'price_change_24h', 'price_change_percentage_24h', 'circulating_supply', 'total_supply', 'ath', 'ath_date', 'last_updated']))), true) THEN 'missing_field' WHEN kind = 'global' AND NOT (json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data') = 'OBJECT', false)) THEN 'bad_json' WHEN kind = 'global' AND NOT (list_has_all(json_keys(body, '$.data'), ['active_cryptocurrencies', 'market_cap_change_percentage_24h_usd']) AND coalesce(list_contains(json_keys(body, '$.data.total_market_cap'), 'usd'), false) AND coalesce(list_contains(json_keys(body, '$.data.total_volume'), 'usd'), false) AND coalesce(list_has_all(json_keys(body, '$.data.market_cap_percentage'), ['btc', 'eth']), false)) THEN 'missing_field' WHEN kind = 'history' AND NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'bad_json' WHEN kind = 'history' AND (NOT list_has_all(json_keys(body), ['prices', 'market_caps', 'total_volumes']) OR coin_id IS NULL) THEN 'missing_field' END AS reason FROM (SELECT payload_id, kind, coin_id, batch_ts, body AS raw, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS body FROM (SELECT * FROM landed_payloads QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY batch_ts) = 1))),
decoded AS (SELECT payload_id, CAST(pos AS INTEGER) AS pos, batch_ts, json_extract_string(e, '$."id"') AS id, json_extract_string(e, '$."symbol"') AS symbol, json_extract_string(e, '$."name"') AS name, CAST(json_extract_string(e, '$."current_price"') AS DECIMAL(27,12)) AS current_price, CAST(json_extract_string(e, '$."market_cap"') AS DECIMAL(27,12)) AS market_cap, CAST(json_extract_string(e, '$."market_cap_rank"') AS INTEGER) AS market_cap_rank, CAST(json_extract_string(e, '$."total_volume"') AS DECIMAL(27,12)) AS total_volume, CAST(json_extract_string(e, '$."high_24h"') AS DECIMAL(27,12)) AS high_24h, CAST(json_extract_string(e, '$."low_24h"') AS DECIMAL(27,12)) AS low_24h, CAST(json_extract_string(e, '$."price_change_24h"') AS DECIMAL(27,12)) AS price_change_24h, CAST(json_extract_string(e, '$."price_change_percentage_24h"') AS DECIMAL(27,12)) AS price_change_pct_24h, CAST(json_extract_string(e, '$."circulating_supply"') AS DECIMAL(38,8)) AS circulating_supply, CAST(json_extract_string(e, '$."total_supply"') AS DECIMAL(38,8)) AS total_supply, CAST(json_extract_string(e, '$."ath"') AS DECIMAL(27,12)) AS ath, CAST(replace(json_extract_string(e, '$."ath_date"'), 'Z', '') AS TIMESTAMP) AS ath_date, CAST(replace(json_extract_string(e, '$."last_updated"'), 'Z', '') AS TIMESTAMP) AS last_updated FROM (SELECT payload_id, batch_ts, pos, json_extract(body, '$[' || pos || ']') AS e FROM (SELECT payload_id, batch_ts, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM (SELECT * FROM reasoned WHERE kind = 'markets' AND reason IS NULL AND batch_ts NOT IN (SELECT extracted_at FROM coin_markets WHERE extracted_at IS NOT NULL)) WHERE (json_valid(body) AND json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)))))
SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, ath, ath_date, last_updated, extracted_at FROM coin_markets UNION ALL SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, ath, ath_date, last_updated, batch_ts FROM decoded
