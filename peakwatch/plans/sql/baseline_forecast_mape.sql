SELECT respondent, zone, count(*) AS n_hours, count(forecast_mw) AS n_operator,
       100 * avg(abs(pred_naive - demand_mw) / demand_mw) AS mape_naive,
       100 * avg(abs(forecast_mw - demand_mw) / demand_mw) AS mape_operator
FROM (
  SELECT h.*, p.demand_mw AS pred_naive
  FROM hourly h LEFT JOIN hourly p
    ON p.respondent = h.respondent AND p.zone = h.zone AND p.ts_utc = h.ts_utc - INTERVAL 168 HOUR)
WHERE year(ts_local) = 2023 AND pred_naive IS NOT NULL AND demand_mw IS NOT NULL
GROUP BY respondent, zone
