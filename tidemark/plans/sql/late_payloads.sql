-- late_payloads: DuckDB statement of the result, over the tables registered as views.
SELECT payload_id, kind, batch_ts, batch_ts IN (SELECT extracted_at FROM coin_markets WHERE extracted_at IS NOT NULL) AS applied FROM (SELECT DISTINCT payload_id, kind, batch_ts FROM landed_payloads WHERE kind = 'markets') WHERE batch_ts < (SELECT max(extracted_at) FROM coin_markets) UNION ALL SELECT payload_id, kind, batch_ts, batch_ts IN (SELECT extracted_at FROM global_stats WHERE extracted_at IS NOT NULL) FROM (SELECT DISTINCT payload_id, kind, batch_ts FROM landed_payloads WHERE kind = 'global') WHERE batch_ts < (SELECT max(extracted_at) FROM global_stats)
