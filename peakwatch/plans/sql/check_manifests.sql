SELECT DISTINCT * FROM (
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
  WHERE file_count IS DISTINCT FROM len(stations) * len(downloaded_years))
