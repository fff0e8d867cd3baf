SELECT source_file, min(run_id) AS run_id, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       count(*) FILTER (WHERE NOT (temperature IS NULL OR trim(temperature) IN ('', '-9999', '-9999.0'))) AS temperature_present,
       count(*) FILTER (WHERE NOT (dew_point_temperature IS NULL OR trim(dew_point_temperature) IN ('', '-9999', '-9999.0'))) AS dewpoint_present,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT station_id) = 1
         AND count(*) FILTER (WHERE ts IS NOT NULL AND year(ts) IS DISTINCT FROM file_year) = 0
         AND count(*) > 0
         AND count(*) FILTER (WHERE NOT (temperature IS NULL OR trim(temperature) IN ('', '-9999', '-9999.0'))) > 0 AS ok
FROM (
  SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(obs_date, '%Y-%m-%dT%H:%M:%S') END AS ts,
         TRY_CAST(split_part(string_split(source_file, '_')[-1], '.', 1) AS INTEGER) AS file_year
  FROM weather_readings)
GROUP BY source_file
