SELECT DISTINCT station_id FROM weather_raw
