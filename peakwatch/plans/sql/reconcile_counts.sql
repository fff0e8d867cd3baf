SELECT e.run_id, e.series_type, e.expected_rows, coalesce(c.n, 0) AS landed_rows
FROM (SELECT run_id, s.series_type AS series_type, s.downloaded_rows AS expected_rows
      FROM (SELECT run_id, unnest(series) AS s FROM grid_runs)) e
LEFT JOIN (SELECT run_id, series_type, count(*) AS n FROM grid_landed GROUP BY ALL) c USING (run_id, series_type)
WHERE e.expected_rows IS DISTINCT FROM coalesce(c.n, 0)
