-- poll_returns: DuckDB statement of the result, over the tables registered as views.
SELECT coin_id, extracted_at, prev_extracted_at, price, prev_price, (CASE WHEN (replace(CAST(CAST(prev_price AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) = 0 OR ((replace(CAST(CAST(price - prev_price AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) IS NULL OR (replace(CAST(CAST(prev_price AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((replace(CAST(CAST(price - prev_price AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) < 0) <> ((replace(CAST(CAST(prev_price AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((replace(CAST(CAST(price - prev_price AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT * 100)) * 10000 + abs(replace(CAST(CAST(prev_price AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT)) // (2 * abs(replace(CAST(CAST(prev_price AS DECIMAL(38,12)) AS VARCHAR), '.', '')::HUGEINT))) AS DECIMAL(33,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END) AS return_pct FROM (SELECT id AS coin_id, extracted_at, lag(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS prev_extracted_at, current_price AS price, lag(current_price) OVER (PARTITION BY id ORDER BY extracted_at) AS prev_price FROM (SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY last_updated DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST) AS rn FROM coin_markets WHERE id IS NOT NULL AND extracted_at IS NOT NULL) WHERE rn = 1) WHERE prev_extracted_at IS NOT NULL
