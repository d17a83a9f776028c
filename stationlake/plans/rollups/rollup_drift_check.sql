SELECT station_id, hour, measure,
       CASE WHEN orphan THEN 'orphan'
            WHEN (stored_value IS NULL) <> (fresh_value IS NULL) THEN 'null_mismatch'
            WHEN abs(stored_value - fresh_value) > 0.005 * abs(stored_value) + 1e-9 THEN 'drift'
       END AS finding,
       stored_value, fresh_value
FROM (
    SELECT s.station_id, s.hour, f.bucket IS NULL AS orphan,
           unnest(['temp_avg', 'humidity_avg', 'wind_speed_avg']) AS measure,
           unnest([s.temp_avg, s.humidity_avg, s.wind_speed_avg]) AS stored_value,
           unnest([f.temp_avg, f.humidity_avg, f.wind_speed_avg]) AS fresh_value
    FROM {{sources/stored_hours}} s
    LEFT JOIN {{operators/rollups}} f
        ON f.grain = 'hour' AND f.station_id = s.station_id AND f.bucket = s.hour
)
WHERE finding IS NOT NULL
