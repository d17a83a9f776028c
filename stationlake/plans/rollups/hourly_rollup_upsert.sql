WITH fresh AS (
    SELECT station_id, bucket AS hour, bucket AS local_time, bucket::DATE AS day,
           temp_avg, temp_low AS temp_min, temp_high AS temp_max,
           humidity_avg, humidity_min, humidity_max,
           wind_speed_avg, wind_speed_low AS wind_speed_min, wind_speed_high AS wind_speed_max,
           wind_gust_max, dew_point_avg, windchill_avg, heatindex_avg,
           pressure_max, pressure_min, pressure_trend AS pressure_avg, precip_total
    FROM {{operators/rollups}}
    WHERE grain = 'hour'
)
FROM fresh
UNION ALL
FROM {{sources/stored_hours}} old ANTI JOIN fresh USING (station_id, hour)
