SELECT * FROM demand_long
