WITH sensors AS (
    SELECT station_id, local_time,
           unnest([
               'thermometer', 'hygrometer', 'anemometer', 'wind_vane',
               'barometer', 'rain_gauge', 'solar', 'uv'
           ]) AS sensor,
           unnest([
               avg_temp, avg_humidity, avg_wnd_spd, avg_wnd_dir,
               pressure_max, total_precip, solar_rad_max, uv_max
           ]) AS value
    FROM {{sources/keyed_readings}}
)
SELECT station_id, sensor, count(value) / count(*) AS filled_share,
       max(local_time) FILTER (value IS NOT NULL) AS last_value_at,
       max(local_time) AS last_reading_at,
       CASE WHEN last_value_at IS NULL THEN 'absent'
            WHEN last_reading_at > last_value_at + INTERVAL 24 HOUR THEN 'lapsed'
            ELSE 'working' END AS status
FROM sensors
GROUP BY station_id, sensor
