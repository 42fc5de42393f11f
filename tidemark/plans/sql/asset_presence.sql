-- asset_presence: DuckDB statement of the result, over the tables registered as views.
SELECT id AS coin_id, min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at, count(DISTINCT extracted_at) AS polls, min(market_cap_rank) AS best_rank, max(market_cap_rank) AS worst_rank, count(DISTINCT name) AS names FROM coin_markets GROUP BY id
