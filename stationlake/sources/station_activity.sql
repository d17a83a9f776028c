SELECT station_key, count(*) AS record_count, max(time_utc) AS last_obs_utc
FROM (
    SELECT 'pws:' || station_id AS station_key, to_timestamp(epoch) AS time_utc FROM weather_raw
    UNION ALL
    SELECT 'ndbc:' || station_id, time_utc FROM buoy_readings
    UNION ALL
    SELECT 'icao:' || station_id, time_utc FROM {{sources/airport_observations}}
)
WHERE station_key IS NOT NULL AND time_utc IS NOT NULL
GROUP BY station_key
