SELECT 'series_count' AS check_name, respondent, zone, ts_utc, CAST(series_count AS DOUBLE) AS value
FROM demand_hourly WHERE series_count NOT BETWEEN 1 AND 4
UNION ALL
SELECT 'weight_sum', respondent, zone, NULL::TIMESTAMP, sum(weight) FROM weather_stations
GROUP BY respondent, zone HAVING abs(sum(weight) - 1) > 1e-9
