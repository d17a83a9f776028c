SELECT station_id, count(*) AS raw_rows,
       count(DISTINCT date_trunc('hour', local_time)) AS hourly_rows,
       count(DISTINCT local_time::DATE) AS daily_rows,
       min(local_time) AS first_time, max(local_time) AS last_time
FROM {{sources/first_history_observations}}
GROUP BY station_id
