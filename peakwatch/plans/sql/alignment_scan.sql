SELECT f.respondent, f.zone, o.offset_hours, count(*) AS n_pairs,
       100 * avg(abs(f.value_mw - d.value_mw) / d.value_mw) AS mape
FROM demand_long f
CROSS JOIN (VALUES (-1::BIGINT), (0::BIGINT), (1::BIGINT)) o(offset_hours)
JOIN demand_long d
  ON d.respondent = f.respondent AND d.zone = f.zone AND d.series_type = 'D'
 AND d.ts_utc = f.ts_utc + o.offset_hours * INTERVAL 1 HOUR
WHERE f.series_type = 'DF'
GROUP BY ALL
