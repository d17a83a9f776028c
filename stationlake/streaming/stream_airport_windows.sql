WITH reports AS (
    FROM {{sources/airport_observations}}
    WHERE station_id IS NOT NULL AND time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, time_utc ORDER BY report_id DESC) = 1
)
SELECT station_id, to_timestamp(first_hour * 3600) AS window_start,
       to_timestamp((first_hour + 6) * 3600) AS window_end, count(*) AS reports,
       avg(temp_c) AS temp_avg, min(temp_c) AS temp_low, max(temp_c) AS temp_high,
       avg(wind_mps) AS wind_speed_avg, max(gust_mps) AS wind_gust_max,
       avg(pressure_hpa) AS pressure_avg
FROM (SELECT *, floor(epoch(time_utc) / 3600) - unnest(range(6)) AS first_hour FROM reports)
GROUP BY station_id, first_hour
