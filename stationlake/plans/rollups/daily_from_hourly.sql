SELECT station_id, day, count(*) AS hours,
       avg(temp_avg) AS temp_avg, min(temp_min) AS temp_low, max(temp_max) AS temp_high,
       avg(humidity_avg) AS humidity_avg, avg(wind_speed_avg) AS wind_speed_avg,
       min(wind_speed_min) AS wind_speed_low, max(wind_speed_max) AS wind_speed_high,
       max(wind_gust_max) AS wind_gust_max, avg(dew_point_avg) AS dew_point_avg,
       max(pressure_max) AS pressure_max, min(pressure_min) AS pressure_min,
       coalesce(sum(precip_total), 0) AS precip_total
FROM {{sources/stored_hours}}
GROUP BY station_id, day
