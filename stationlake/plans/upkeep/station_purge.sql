SELECT table_name, station_id, count(*) AS rows_before,
       count(*) FILTER (station_id IS DISTINCT FROM 'XHUBAA01') AS rows_after
FROM (
    SELECT 'weather_raw' AS table_name, station_id FROM weather_raw
    UNION ALL
    SELECT 'stored_hourly', station_id FROM stored_hourly
)
GROUP BY table_name, station_id
