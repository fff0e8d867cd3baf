SELECT s.respondent, s.zone, g.station, g.date_utc, g.n_hours, 24 - g.n_hours AS n_missing
FROM (SELECT station, CAST(ts_utc AS DATE) AS date_utc, count(*) AS n_hours FROM station_hourly GROUP BY ALL) g
JOIN weather_stations s USING (station)
WHERE g.n_hours < 24
