SELECT c.respondent, c.zone, c.site_id, c.start_utc, c.committed_mw, COUNT(b.baseline_mw) AS n_intervals,
       AVG(b.baseline_mw) AS baseline_mw, AVG(b.load_mw) AS actual_mw, AVG(b.baseline_mw) - AVG(b.load_mw) AS delivered_mw,
       (AVG(b.baseline_mw) - AVG(b.load_mw)) / NULLIF(c.committed_mw, 0) AS performance
FROM (SELECT DISTINCT * FROM curtailment_calls) c
LEFT JOIN (
  SELECT site_id, ts_utc, load_mw, AVG(usual_mw) AS baseline_mw FROM (
    SELECT r.site_id, r.ts_utc, r.load_mw, u.load_mw AS usual_mw,
           ROW_NUMBER() OVER (PARTITION BY r.site_id, r.ts_utc ORDER BY u.ts_utc DESC) AS place
    FROM (SELECT DISTINCT site_id, ts_utc, load_mw, (ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS ts_local
          FROM meter_intervals m WHERE load_mw IS NOT NULL
           AND EXISTS (SELECT 1 FROM curtailment_calls k WHERE k.site_id = m.site_id AND m.ts_utc >= k.start_utc AND m.ts_utc < k.end_utc)) r
    JOIN (SELECT DISTINCT site_id, ts_utc, load_mw, (ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS ts_local
          FROM meter_intervals WHERE load_mw IS NOT NULL) u
      ON u.site_id = r.site_id AND CAST(u.ts_local AS TIME) = CAST(r.ts_local AS TIME)
     AND CAST(u.ts_local AS DATE) < CAST(r.ts_local AS DATE) AND (isodow(u.ts_local) >= 6) = (isodow(r.ts_local) >= 6)
    WHERE NOT EXISTS (
      SELECT 1 FROM curtailment_calls t WHERE t.site_id = u.site_id AND t.end_utc > t.start_utc
       AND CAST(u.ts_local AS DATE) BETWEEN CAST((t.start_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE)
       AND CAST(((t.end_utc - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE)))
  WHERE place <= 5 GROUP BY site_id, ts_utc, load_mw) b
  ON b.site_id = c.site_id AND b.ts_utc >= c.start_utc AND b.ts_utc < c.end_utc
GROUP BY c.respondent, c.zone, c.site_id, c.start_utc, c.committed_mw
