-- ingest_global_polls: DuckDB statement of the result, over the tables registered as views.
WITH reasoned AS (SELECT payload_id, kind, coin_id, batch_ts, raw AS body, CASE WHEN kind IS NULL OR kind NOT IN ('markets', 'global', 'history') THEN 'unknown_kind' WHEN kind = 'markets' AND NOT (json_valid(body) AND json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)) THEN 'bad_json' WHEN kind = 'markets' AND NOT coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: list_has_all(json_keys(x), ['id', 'symbol', 'name', 'current_price', 'market_cap', 'market_cap_rank', 'total_volume', 'high_24h', 'low_24h', 'price_change_24h', 'price_change_percentage_24h', 'circulating_supply', 'total_supply', 'ath', 'ath_date', 'last_updated']))), true) THEN 'missing_field' WHEN kind = 'global' AND NOT (json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data') = 'OBJECT', false)) THEN 'bad_json' WHEN kind = 'global' AND NOT (list_has_all(json_keys(body, '$.data'), ['active_cryptocurrencies', 'market_cap_change_percentage_24h_usd']) AND coalesce(list_contains(json_keys(body, '$.data.total_market_cap'), 'usd'), false) AND coalesce(list_contains(json_keys(body, '$.data.total_volume'), 'usd'), false) AND coalesce(list_has_all(json_keys(body, '$.data.market_cap_percentage'), ['btc', 'eth']), false)) THEN 'missing_field' WHEN kind = 'history' AND NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'bad_json' WHEN kind = 'history' AND (NOT list_has_all(json_keys(body), ['prices', 'market_caps', 'total_volumes']) OR coin_id IS NULL) THEN 'missing_field' END AS reason FROM (SELECT payload_id, kind, coin_id, batch_ts, body AS raw, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS body FROM (SELECT * FROM landed_payloads QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY batch_ts) = 1)))
SELECT * FROM global_stats UNION ALL SELECT CAST(json_extract_string(body, '$.data.active_cryptocurrencies') AS INTEGER) AS active_cryptocurrencies, CAST(json_extract_string(body, '$.data.total_market_cap.usd') AS DECIMAL(27,12)) AS total_market_cap_usd, CAST(json_extract_string(body, '$.data.total_volume.usd') AS DECIMAL(27,12)) AS total_volume_usd, CAST(json_extract_string(body, '$.data.market_cap_percentage.btc') AS DECIMAL(27,12)) AS btc_dominance, CAST(json_extract_string(body, '$.data.market_cap_percentage.eth') AS DECIMAL(27,12)) AS eth_dominance, CAST(json_extract_string(body, '$.data.market_cap_change_percentage_24h_usd') AS DECIMAL(27,12)) AS market_cap_change_pct_24h, batch_ts FROM reasoned WHERE kind = 'global' AND reason IS NULL AND batch_ts NOT IN (SELECT extracted_at FROM global_stats WHERE extracted_at IS NOT NULL)
