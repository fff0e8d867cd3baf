SELECT r.run_id, r.respondent, r.zone, r.status, coalesce(n.n_rows, 0) AS n_rows,
       coalesce(v.n_violations, 0) AS n_violations,
       r.status = 'complete' AND coalesce(v.n_violations, 0) = 0 AS loaded
FROM grid_runs r
LEFT JOIN (SELECT run_id, count(*) AS n_rows FROM grid_landed GROUP BY run_id) n USING (run_id)
LEFT JOIN (
  SELECT run_id, count(*) AS n_violations FROM (
    SELECT run_id FROM (SELECT DISTINCT * FROM (
  SELECT 'demand' AS source, run_id, '' AS item, 'run_not_complete' AS rule FROM grid_runs
  WHERE status IS DISTINCT FROM 'complete'
  UNION ALL
  SELECT 'demand', run_id, '', 'series_list' FROM grid_runs
  WHERE coalesce(list_sort(series_types), []) IS DISTINCT FROM ['D', 'DF', 'NG', 'TI']
     OR coalesce(list_sort([s.series_type FOR s IN series]), []) IS DISTINCT FROM ['D', 'DF', 'NG', 'TI']
  UNION ALL
  SELECT 'demand', run_id, coalesce(s.series_type, ''), rule FROM (
    SELECT run_id, unnest(series) AS s FROM grid_runs) e,
    LATERAL (SELECT 'series_not_complete' AS rule WHERE s.status IS DISTINCT FROM 'complete'
             UNION ALL SELECT 'rows_vs_total' WHERE s.downloaded_rows IS DISTINCT FROM s.server_total
             UNION ALL SELECT 'page_count' WHERE coalesce(len(s.page_files), 0) IS DISTINCT FROM s.page_count)
  UNION ALL
  SELECT 'demand', p.run_id, p.source_file, 'page_missing' FROM (
    SELECT run_id, unnest(s.page_files) AS source_file FROM (SELECT run_id, unnest(series) AS s FROM grid_runs)) p
  WHERE NOT EXISTS (SELECT 1 FROM grid_landed l WHERE l.run_id = p.run_id AND l.source_file = p.source_file)
  UNION ALL
  SELECT 'weather', run_id, '', 'run_not_complete' FROM weather_runs WHERE status IS DISTINCT FROM 'complete'
  UNION ALL
  SELECT 'weather', run_id, '', 'file_count' FROM weather_runs
  WHERE file_count IS DISTINCT FROM len(stations) * len(downloaded_years))) m WHERE source = 'demand'
    UNION ALL
    SELECT run_id FROM (SELECT run_id, series_type, period, rule, count(*) AS n_rows FROM (
  SELECT l.run_id, l.series_type, l.period,
         unnest([CASE WHEN l.respondent IS DISTINCT FROM r.respondent THEN 'wrong_respondent' END,
                 CASE WHEN l.series_type IS DISTINCT FROM
                        (CASE WHEN len(string_split(l.source_file, '/')) >= 2 THEN string_split(l.source_file, '/')[2] END)
                      THEN 'wrong_type' END,
                 CASE WHEN l.period = '' THEN 'empty_period' END]) AS rule
  FROM grid_landed l JOIN grid_runs r USING (run_id))
WHERE rule IS NOT NULL GROUP BY ALL
UNION ALL
SELECT l.run_id, l.series_type, l.period, 'duplicate_period', count(*)
FROM grid_landed l JOIN grid_runs r USING (run_id)
GROUP BY l.run_id, l.series_type, l.period HAVING count(*) > 1) c
    UNION ALL
    SELECT run_id FROM (SELECT e.run_id, e.series_type, e.expected_rows, coalesce(c.n, 0) AS landed_rows
FROM (SELECT run_id, s.series_type AS series_type, s.downloaded_rows AS expected_rows
      FROM (SELECT run_id, unnest(series) AS s FROM grid_runs)) e
LEFT JOIN (SELECT run_id, series_type, count(*) AS n FROM grid_landed GROUP BY ALL) c USING (run_id, series_type)
WHERE e.expected_rows IS DISTINCT FROM coalesce(c.n, 0)) k)
  GROUP BY run_id) v USING (run_id)
