-- dominance_trend: DuckDB statement of the result, over the tables registered as views.
SELECT day, b AS btc_dominance, e AS eth_dominance, b - lag(b) OVER (ORDER BY day) AS btc_change, e - lag(e) OVER (ORDER BY day) AS eth_change FROM (SELECT CAST(extracted_at AS DATE) AS day, arg_max({'b': btc_dominance}, extracted_at)['b'] AS b, arg_max({'e': eth_dominance}, extracted_at)['e'] AS e FROM (SELECT DISTINCT * FROM global_stats WHERE extracted_at IS NOT NULL) GROUP BY day)
