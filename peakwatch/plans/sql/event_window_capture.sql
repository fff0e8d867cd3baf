SELECT e.respondent, e.zone, e.window_hours, COUNT(*) AS n_days,
       COUNT(*) FILTER (e.peak_ts >= e.start_ts AND e.peak_ts < e.start_ts + to_hours(e.window_hours)) AS n_covered,
       COUNT(*) FILTER (e.peak_ts >= e.start_ts AND e.peak_ts < e.start_ts + to_hours(e.window_hours)) / COUNT(*) AS capture_rate
FROM (
  SELECT p.respondent, p.zone, p.date_local, p.peak_ts, r.window_hours, ARG_MAX(r.start_ts, (r.total_mw, -epoch(r.start_ts))) AS start_ts
  FROM (SELECT respondent, zone, date_local, peak_ts FROM (
          SELECT *, RANK() OVER (PARTITION BY respondent, zone, year(date_local) ORDER BY peak_mw DESC) AS place FROM (
            SELECT respondent, zone, CAST((ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS date_local,
                   MAX(demand_mw) AS peak_mw, ARG_MAX(ts_utc, (demand_mw, -epoch(ts_utc))) AS peak_ts
            FROM zone_hours WHERE demand_mw IS NOT NULL GROUP BY ALL)
          WHERE month(date_local) BETWEEN 6 AND 9 AND year(date_local) < 2025) WHERE place <= 5) p
  JOIN (SELECT a.respondent, a.zone, CAST((a.ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS date_local,
               w.window_hours, a.ts_utc AS start_ts, SUM(b.forecast_mw) AS total_mw
        FROM (SELECT DISTINCT respondent, zone, ts_utc FROM zone_hours WHERE month(ts_utc) BETWEEN 6 AND 10) a
        CROSS JOIN (SELECT CAST(range AS INTEGER) AS window_hours FROM range(1, 9)) w
        JOIN (SELECT DISTINCT respondent, zone, ts_utc, forecast_mw FROM zone_hours WHERE forecast_mw IS NOT NULL) b
          ON b.respondent = a.respondent AND b.zone = a.zone AND b.ts_utc >= a.ts_utc AND b.ts_utc < a.ts_utc + to_hours(w.window_hours)
         AND CAST((b.ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE)
           = CAST((a.ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE)
        GROUP BY ALL HAVING COUNT(*) = w.window_hours) r
    ON r.respondent = p.respondent AND r.zone = p.zone AND r.date_local = p.date_local
  GROUP BY ALL) e
GROUP BY e.respondent, e.zone, e.window_hours
