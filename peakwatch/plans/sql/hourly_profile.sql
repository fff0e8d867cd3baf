SELECT respondent, zone, hr_local, avg(demand_mw) AS mean_demand_mw, count(*) AS n
FROM hourly WHERE demand_mw IS NOT NULL GROUP BY ALL
