SELECT respondent, zone, month_local, hr_local,
       CASE WHEN dow_local IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS daytype,
       100 * avg(abs(forecast_mw - demand_mw) / demand_mw) AS mape, avg(forecast_mw - demand_mw) AS bias_mw,
       count(*) AS n
FROM hourly WHERE forecast_mw IS NOT NULL AND demand_mw IS NOT NULL GROUP BY ALL
