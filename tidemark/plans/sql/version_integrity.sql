-- version_integrity: DuckDB statement of the result, over the tables registered as views.
SELECT coin_id, count(*) FILTER (WHERE valid_to IS NULL) AS open_versions, count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS bad_intervals, count(*) FILTER (WHERE nxt IS NOT NULL AND (valid_to IS NULL OR valid_to > nxt)) AS "overlaps" FROM (SELECT *, lead(valid_from) OVER (PARTITION BY coin_id ORDER BY valid_from) AS nxt FROM rank_versions) GROUP BY coin_id HAVING count(*) FILTER (WHERE valid_to IS NULL) <> 1 OR count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) > 0 OR count(*) FILTER (WHERE nxt IS NOT NULL AND (valid_to IS NULL OR valid_to > nxt)) > 0
