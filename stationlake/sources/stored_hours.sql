-- The stored hourly rows in the present table's columns, with NaN as null.
WITH retyped AS (
    SELECT station_id, hour::TIMESTAMP AS hour, local_time,
           CASE WHEN NOT isnan(COLUMNS('.*_(avg|min|max|total)'))
                THEN COLUMNS('.*_(avg|min|max|total)') END AS "\0"
    FROM stored_hourly
)
SELECT station_id, hour, local_time, hour::DATE AS day,
       temp_avg, temp_min, temp_max, humidity_avg, humidity_min, humidity_max,
       wind_speed_avg, wind_speed_min, wind_speed_max, wind_gust_max,
       dew_point_avg, windchill_avg, heatindex_avg,
       pressure_max, pressure_min, pressure_avg, precip_total
FROM retyped
