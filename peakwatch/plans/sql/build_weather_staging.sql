SELECT * FROM weather_hourly
