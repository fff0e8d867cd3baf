SELECT run_id, series_type, period, rule, count(*) AS n_rows FROM (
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
GROUP BY l.run_id, l.series_type, l.period HAVING count(*) > 1
