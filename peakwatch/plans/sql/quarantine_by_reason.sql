SELECT source, respondent, zone, series, reason, count(*) AS n_rows FROM (
  SELECT 'demand' AS source, respondent, zone, series_type AS series, reason
  FROM classified_demand WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'weather', s.respondent, s.zone, 'temperature', c.reason
  FROM classified_readings c JOIN weather_stations s USING (station) WHERE c.reason IS NOT NULL)
GROUP BY ALL
