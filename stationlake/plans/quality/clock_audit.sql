WITH checked AS (
    SELECT station_id, local_time,
           abs(date_sub('second', to_timestamp(epoch) AT TIME ZONE zones.name, local_time))
               AS error,
           count(DISTINCT epoch) OVER (PARTITION BY station_id, local_time) AS instants
    FROM {{sources/keyed_readings}}
    LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) zones ON zones.name = tz
)
SELECT station_id, local_time::DATE AS day, count(*) AS readings,
       count(*) - count(error) AS unverifiable, count(*) FILTER (error > 0) AS mismatched,
       max(error) AS max_error_seconds,
       count(DISTINCT local_time) FILTER (instants > 1) AS colliding_times
FROM checked
GROUP BY 1, 2
