-- purge_expired_polls: DuckDB statement of the result, over the tables registered as views.
SELECT * FROM coin_markets WHERE extracted_at IS NULL OR extracted_at >= TIMESTAMP '2026-10-15 00:00:00' - INTERVAL 90 DAYS
