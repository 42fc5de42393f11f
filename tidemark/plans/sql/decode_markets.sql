-- decode_markets: DuckDB statement of the result, over the tables registered as views.
WITH decoded AS (SELECT payload_id, CAST(pos AS INTEGER) AS pos, batch_ts, json_extract_string(e, '$."id"') AS id, json_extract_string(e, '$."symbol"') AS symbol, json_extract_string(e, '$."name"') AS name, CAST(json_extract_string(e, '$."current_price"') AS DECIMAL(27,12)) AS current_price, CAST(json_extract_string(e, '$."market_cap"') AS DECIMAL(27,12)) AS market_cap, CAST(json_extract_string(e, '$."market_cap_rank"') AS INTEGER) AS market_cap_rank, CAST(json_extract_string(e, '$."total_volume"') AS DECIMAL(27,12)) AS total_volume, CAST(json_extract_string(e, '$."high_24h"') AS DECIMAL(27,12)) AS high_24h, CAST(json_extract_string(e, '$."low_24h"') AS DECIMAL(27,12)) AS low_24h, CAST(json_extract_string(e, '$."price_change_24h"') AS DECIMAL(27,12)) AS price_change_24h, CAST(json_extract_string(e, '$."price_change_percentage_24h"') AS DECIMAL(27,12)) AS price_change_pct_24h, CAST(json_extract_string(e, '$."circulating_supply"') AS DECIMAL(38,8)) AS circulating_supply, CAST(json_extract_string(e, '$."total_supply"') AS DECIMAL(38,8)) AS total_supply, CAST(json_extract_string(e, '$."ath"') AS DECIMAL(27,12)) AS ath, CAST(replace(json_extract_string(e, '$."ath_date"'), 'Z', '') AS TIMESTAMP) AS ath_date, CAST(replace(json_extract_string(e, '$."last_updated"'), 'Z', '') AS TIMESTAMP) AS last_updated FROM (SELECT payload_id, batch_ts, pos, json_extract(body, '$[' || pos || ']') AS e FROM (SELECT payload_id, batch_ts, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM (SELECT * FROM landed_payloads WHERE kind = 'markets' QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY batch_ts) = 1) WHERE (json_valid(body) AND json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)))))
SELECT * FROM decoded
