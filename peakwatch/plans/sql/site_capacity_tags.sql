SELECT s.respondent, s.zone, s.site_id, p.summer_year, COUNT(*) AS n_peak_hours, AVG(s.load_mw) AS tag_mw,
       AVG(s.load_mw) * 329.17 * 365 AS yearly_charge
FROM (SELECT DISTINCT respondent, zone, site_id, ts_utc, load_mw FROM site_loads WHERE load_mw IS NOT NULL) s
JOIN (SELECT l.respondent, l.zone, l.summer_year, MIN(h.ts_utc) AS ts_utc
      FROM labels l JOIN hourly h ON h.respondent = l.respondent AND h.zone = l.zone
       AND h.date_local = l.date_local AND h.demand_mw = l.daily_peak_mw
      WHERE l.is_complete_summer AND l.is_top5
      GROUP BY l.respondent, l.zone, l.summer_year, l.date_local) p
  ON p.respondent = s.respondent AND p.zone = s.zone AND p.ts_utc = s.ts_utc
GROUP BY ALL
