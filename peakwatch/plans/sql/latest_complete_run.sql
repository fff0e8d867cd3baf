SELECT 'demand' AS source, respondent, zone, max(run_id) AS run_id FROM grid_runs WHERE status = 'complete' GROUP BY respondent, zone
UNION ALL
SELECT 'weather', respondent, zone, max(run_id) FROM weather_runs WHERE status = 'complete' GROUP BY respondent, zone
