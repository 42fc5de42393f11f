-- market_breadth: DuckDB statement of the result, over the tables registered as views.
WITH clean AS (SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at FROM price_history WHERE price_usd IS NOT NULL)
SELECT price_date, count(*) FILTER (WHERE price_usd > prev) AS advancers, count(*) FILTER (WHERE price_usd < prev) AS decliners, count(*) FILTER (WHERE price_usd = prev) AS unchanged, count(*) AS total FROM (SELECT *, lag(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS prev FROM clean) WHERE prev IS NOT NULL GROUP BY price_date
