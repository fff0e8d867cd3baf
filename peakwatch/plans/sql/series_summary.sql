SELECT respondent, zone, column_name, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, avg(value) AS mean, max(value) AS max,
       min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM (
  SELECT respondent, zone, ts_utc, 'demand_mw' AS column_name, demand_mw AS value FROM hourly
  UNION ALL SELECT respondent, zone, ts_utc, 'forecast_mw', forecast_mw FROM hourly
  UNION ALL SELECT respondent, zone, ts_utc, 'temp_composite_c', temp_composite_c FROM hourly)
GROUP BY ALL
