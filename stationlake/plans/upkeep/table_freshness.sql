SELECT 'weather_raw' AS table_name, station_id, max(local_time) AS latest_time
FROM weather_raw GROUP BY station_id
UNION ALL
SELECT 'stored_hourly', station_id, max(TRY_CAST(hour AS TIMESTAMP))
FROM stored_hourly GROUP BY station_id
UNION ALL
SELECT 'buoy_readings', station_id, max(time_utc) AT TIME ZONE 'UTC'
FROM buoy_readings GROUP BY station_id
