-- stale_assets: DuckDB statement of the result, over the tables registered as views.
WITH full_polls AS (SELECT extracted_at FROM coin_markets WHERE id IS NOT NULL AND extracted_at IS NOT NULL GROUP BY extracted_at HAVING count(DISTINCT id) >= 2), last_full AS (SELECT max(extracted_at) AS t FROM full_polls), newest AS (SELECT id, extracted_at, market_cap_rank FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, last_updated DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST) AS rn FROM coin_markets WHERE id IS NOT NULL AND extracted_at IS NOT NULL) WHERE rn = 1) SELECT n.id AS coin_id, n.extracted_at AS last_seen_at, n.market_cap_rank AS last_rank, (SELECT count(*) FROM full_polls f WHERE f.extracted_at > n.extracted_at) AS polls_missed FROM newest n, last_full l WHERE NOT EXISTS (SELECT 1 FROM coin_markets c WHERE c.id = n.id AND c.extracted_at = l.t)
