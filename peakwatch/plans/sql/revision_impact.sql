SELECT respondent, zone, series_type, count(*) AS n_periods,
       count(*) FILTER (WHERE n_runs > 1) AS n_revised,
       count(*) FILTER (WHERE current IS DISTINCT FROM first) AS n_changed,
       avg(abs(cur_mw - first_mw)) FILTER (WHERE current IS DISTINCT FROM first) AS mean_abs_change_mw,
       max(abs(cur_mw - first_mw)) FILTER (WHERE current IS DISTINCT FROM first) AS max_abs_change_mw
FROM (
  SELECT c.respondent, c.zone, c.series_type, c.period, c.value AS current, f.value AS first, f.n_runs,
         CASE WHEN regexp_full_match(c.value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(c.value AS DOUBLE) END AS cur_mw,
         CASE WHEN regexp_full_match(f.value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f.value AS DOUBLE) END AS first_mw
  FROM current_versions c
  JOIN (
    SELECT respondent, zone, series_type, period, count(DISTINCT run_id) AS n_runs,
           arg_min_null(value, (run_id, raw_row, source_file, source_offset)) AS value
    FROM grid_landed l JOIN complete_runs r USING (run_id)
    GROUP BY ALL) f USING (respondent, zone, series_type, period))
GROUP BY ALL
