-- duplicate_poll_rows: DuckDB statement of the result, over the tables registered as views.
SELECT id, extracted_at, sum(c) AS n_rows, count(*) AS n_distinct FROM (SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, ath, ath_date, last_updated, extracted_at, count(*) AS c FROM coin_markets WHERE id IS NOT NULL AND extracted_at IS NOT NULL GROUP BY ALL) GROUP BY id, extracted_at HAVING sum(c) > 1
