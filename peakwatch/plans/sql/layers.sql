-- Warehouse layers over the landed tables, as DuckDB common table expressions.
complete_runs AS (
  SELECT run_id, completed_at_utc FROM grid_runs WHERE status = 'complete'
),
current_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, r.completed_at_utc,
           row_number() OVER (
             PARTITION BY l.respondent, l.zone, l.series_type, l.period
             ORDER BY r.completed_at_utc DESC NULLS LAST, l.run_id DESC, l.raw_row DESC,
                      l.source_file DESC, l.source_offset DESC, l.source_page DESC) AS rn
    FROM grid_landed l JOIN complete_runs r USING (run_id))
  WHERE rn = 1
),
classified_demand AS (
  SELECT *,
         CASE
           WHEN ts_utc IS NULL THEN 'invalid_period'
           WHEN value IS NULL THEN 'missing_value'
           WHEN NOT regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'invalid_value'
           WHEN series_type IN ('D', 'DF') AND (value_mw < 20000 OR value_mw > 175000) THEN 'implausible_magnitude'
         END AS reason
  FROM (
    SELECT *,
           CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}')
                THEN try_strptime(period, '%Y-%m-%dT%H') END AS ts_utc,
           CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(value AS DOUBLE) END AS value_mw
    FROM current_versions)
),
demand_long AS (
  SELECT respondent, zone, series_type, ts_utc, respondent_name, series_name, value_mw, value_units,
         run_id AS source_run_id, source_file, loaded_at_utc
  FROM classified_demand WHERE reason IS NULL
),
demand_hourly AS (
  SELECT respondent, zone, ts_utc,
         max(CASE WHEN series_type = 'D' THEN value_mw END) AS demand_mw,
         max(CASE WHEN series_type = 'DF' THEN value_mw END) AS demand_forecast_mw,
         max(CASE WHEN series_type = 'NG' THEN value_mw END) AS net_generation_mw,
         max(CASE WHEN series_type = 'TI' THEN value_mw END) AS total_interchange_mw,
         count(*) AS series_count
  FROM (
    SELECT respondent, zone, series_type, value_mw,
           CASE WHEN series_type = 'DF' THEN ts_utc + INTERVAL 1 HOUR ELSE ts_utc END AS ts_utc
    FROM demand_long WHERE series_type IN ('D', 'DF', 'NG', 'TI'))
  GROUP BY respondent, zone, ts_utc
),
classified_readings AS (
  SELECT run_id, station, station_id, source_file, obs_date, temp_raw, ts_utc,
         CASE WHEN NOT missing AND numeric THEN TRY_CAST(trim(temp_raw) AS DOUBLE) END AS temp_c,
         CASE
           WHEN ts_utc IS NULL THEN 'invalid_timestamp'
           WHEN NOT missing AND NOT numeric THEN 'unparseable_temp'
           WHEN NOT missing AND (TRY_CAST(trim(temp_raw) AS DOUBLE) < -40 OR TRY_CAST(trim(temp_raw) AS DOUBLE) > 50)
             THEN 'implausible_temp'
         END AS reason
  FROM (
    SELECT r.run_id, s.station, r.station_id, r.source_file, r.obs_date, r.temperature AS temp_raw,
           CASE WHEN regexp_full_match(r.obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(r.obs_date, '%Y-%m-%dT%H:%M:%S') END AS ts_utc,
           (r.temperature IS NULL OR trim(r.temperature) IN ('', '-9999', '-9999.0')) AS missing,
           coalesce(regexp_full_match(trim(r.temperature), '[+-]?[0-9]+(\.[0-9]+)?'), false) AS numeric
    FROM weather_readings r JOIN weather_stations s USING (station_id))
),
loaded_weather_runs AS (
  SELECT respondent, zone, max(run_id) AS run_id FROM weather_runs WHERE status = 'complete'
  GROUP BY respondent, zone
),
loaded_readings AS (
  SELECT c.*, w.respondent, w.zone FROM classified_readings c JOIN loaded_weather_runs w USING (run_id)
),
reading_store AS (
  SELECT station, ts_utc, temp_c FROM loaded_readings WHERE reason IS NULL
),
station_hourly AS (
  SELECT station, hour AS ts_utc, temp_c FROM (
    SELECT station, hour, temp_c,
           row_number() OVER (PARTITION BY station, hour
                              ORDER BY abs(epoch(ts_utc) - epoch(hour)), ts_utc, temp_c) AS rn
    FROM (SELECT *, date_trunc('hour', ts_utc + INTERVAL 30 MINUTE) AS hour
          FROM reading_store WHERE temp_c IS NOT NULL))
  WHERE rn = 1
),
weather_hourly AS (
  SELECT s.respondent, s.zone, h.ts_utc,
         sum(s.weight * h.temp_c) / sum(s.weight) AS temp_composite_c, count(*) AS n_stations
  FROM station_hourly h JOIN weather_stations s USING (station)
  GROUP BY s.respondent, s.zone, h.ts_utc
),
hourly AS (
  SELECT *, CAST(hour(ts_local) AS BIGINT) AS hr_local, CAST(isodow(ts_local) AS BIGINT) AS dow_local,
         CAST(month(ts_local) AS BIGINT) AS month_local, CAST(ts_local AS DATE) AS date_local
  FROM (
    SELECT d.respondent, d.zone, d.ts_utc, d.demand_mw, d.demand_forecast_mw AS forecast_mw,
           w.temp_composite_c,
           ((d.ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') AS ts_local
    FROM demand_hourly d LEFT JOIN weather_hourly w USING (respondent, zone, ts_utc))
),
daily AS (
  SELECT respondent, zone, date_local, CAST(year(date_local) AS INTEGER) AS summer_year,
         CAST(month(date_local) AS BIGINT) AS month_local, CAST(isodow(date_local) AS BIGINT) AS dow_local,
         max(demand_mw) AS daily_peak_mw,
         CAST(arg_min(hr_local, ts_utc) FILTER (WHERE demand_mw = day_max) AS BIGINT) AS hour_of_peak,
         max(forecast_mw) AS df_peak_mw, max(temp_composite_c) AS temp_max_c,
         avg(temp_composite_c) AS temp_mean_c
  FROM (SELECT *, max(demand_mw) OVER (PARTITION BY respondent, zone, date_local) AS day_max FROM hourly)
  GROUP BY respondent, zone, date_local
),
labels AS (
  SELECT respondent, zone, date_local, summer_year, daily_peak_mw, peak_rank,
         peak_rank <= 5 AS is_top5,
         (summer_year < year(DATE '2025-08-20') OR DATE '2025-08-20' > make_date(summer_year, 9, 30))
           AS is_complete_summer
  FROM (
    SELECT *, rank() OVER (PARTITION BY respondent, zone, summer_year
                           ORDER BY daily_peak_mw DESC NULLS LAST) AS peak_rank
    FROM daily WHERE month_local BETWEEN 6 AND 9)
),
features AS (
  SELECT respondent, zone, date_local, summer_year, df_peak_mw, temp_max_c AS temp_fc_max,
         dow_local IN (6, 7) AS is_weekend,
         CAST(datediff('day', date_local, max(date_local) OVER season) AS BIGINT) AS days_left,
         list_sort(list(daily_peak_mw) FILTER (WHERE daily_peak_mw IS NOT NULL) OVER earlier, 'DESC')[5]
           AS s2d_top5_cutoff,
         df_peak_mw - list_sort(list(daily_peak_mw) FILTER (WHERE daily_peak_mw IS NOT NULL) OVER earlier, 'DESC')[5]
           AS df_vs_cutoff,
         max(daily_peak_mw) OVER (PARTITION BY respondent, zone, summer_year ORDER BY date_local
                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent_max_7d
  FROM daily WHERE month_local BETWEEN 6 AND 9
  WINDOW season AS (PARTITION BY respondent, zone, summer_year),
         earlier AS (PARTITION BY respondent, zone, summer_year ORDER BY date_local
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
labelled AS (
  SELECT f.*, l.daily_peak_mw, l.peak_rank, l.is_top5, l.is_complete_summer
  FROM features f JOIN labels l USING (respondent, zone, date_local)
  WHERE l.is_complete_summer
),
floors AS (
  SELECT respondent, zone, quantile_cont(df_peak_mw, 0.75) AS floor_mw FROM labelled GROUP BY respondent, zone
),
rule_v2 AS (
  SELECT l.*, f.floor_mw,
         CASE WHEN s2d_top5_cutoff IS NULL THEN floor_mw ELSE greatest(s2d_top5_cutoff, floor_mw) END AS bar_mw
  FROM labelled l LEFT JOIN floors f USING (respondent, zone)
),
rule_backtest AS (
  SELECT respondent, zone, summer_year,
         count(*) FILTER (WHERE alarm AND is_top5) AS caught, count(*) FILTER (WHERE alarm) AS alarms
  FROM (SELECT *, coalesce(df_peak_mw IS NOT NULL AND df_peak_mw >= bar_mw - 1000, false) AS alarm FROM rule_v2)
  GROUP BY respondent, zone, summer_year
),
scorecard AS (
  SELECT b.respondent, b.zone, count(*) AS n_summers, CAST(sum(caught) AS BIGINT) AS total_caught,
         coalesce(max(p.total_peaks), 0) AS total_peaks,
         quantile_cont(alarms, 0.5) AS median_alarms, max(alarms) AS max_alarms
  FROM rule_backtest b LEFT JOIN (
    SELECT respondent, zone, count(*) FILTER (WHERE is_top5) AS total_peaks FROM labelled GROUP BY respondent, zone
  ) p USING (respondent, zone)
  GROUP BY b.respondent, b.zone
)
