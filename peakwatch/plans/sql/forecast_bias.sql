SELECT respondent, zone, avg(forecast_mw - demand_mw) AS bias_mw,
       100 * avg(abs(forecast_mw - demand_mw) / demand_mw) AS mape, count(*) AS n
FROM hourly WHERE forecast_mw IS NOT NULL AND demand_mw IS NOT NULL GROUP BY ALL
