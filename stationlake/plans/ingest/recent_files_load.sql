SELECT file_path, grain,
       CASE grain WHEN 'hour' THEN strftime(local_time, '%Y-%m-%d %H:00:00')
                  ELSE strftime(local_time, '%Y-%m-%d') END AS bucket,
       station_id,
       avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max,
       avg(humidity) AS humidity_mean, min(humidity) AS humidity_min, max(humidity) AS humidity_max,
       avg(wind_speed) AS wind_speed_mean,
       min(wind_speed) AS wind_speed_min, max(wind_speed) AS wind_speed_max,
       coalesce(sum(precip_rate), 0) AS precip_rate_sum
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {{sources/recent_flat_readings}})
WHERE local_time IS NOT NULL
GROUP BY ALL
