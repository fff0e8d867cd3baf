SELECT table_name, key_text, CAST(sum(n) AS BIGINT) AS n_rows FROM (
  SELECT 'demand' AS table_name,
         concat_ws('|', coalesce(run_id, ''), coalesce(series_type, ''), coalesce(period, '')) AS key_text,
         count(*) AS n
  FROM grid_landed GROUP BY run_id, series_type, period
  HAVING count(*) > 1 OR run_id IS NULL OR series_type IS NULL OR period IS NULL
  UNION ALL
  SELECT 'weather', concat_ws('|', coalesce(station, ''), coalesce(CAST(ts_utc AS VARCHAR), '')), count(*)
  FROM reading_store GROUP BY station, ts_utc
  HAVING count(*) > 1 OR station IS NULL OR ts_utc IS NULL)
GROUP BY ALL
