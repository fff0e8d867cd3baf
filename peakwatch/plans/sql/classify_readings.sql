SELECT * FROM classified_readings
