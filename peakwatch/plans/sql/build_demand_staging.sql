SELECT * FROM demand_hourly
