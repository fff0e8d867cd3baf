SELECT h.respondent, h.zone, h.ts_utc, h.ts_local, h.demand_mw, h.forecast_mw, p.demand_mw AS pred_naive
FROM hourly h LEFT JOIN hourly p
  ON p.respondent = h.respondent AND p.zone = h.zone AND p.ts_utc = h.ts_utc - INTERVAL 168 HOUR
