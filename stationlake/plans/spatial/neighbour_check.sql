WITH hourly AS (
    SELECT station_id, floor(epoch / 3600) AS hour, avg(avg_temp) AS temp
    FROM weather_raw
    WHERE avg_temp BETWEEN -80 AND 140
    GROUP BY 1, 2
), deviations AS (
    SELECT own.station_id, own.temp - median(other.temp) AS deviation
    FROM {{operators/close_pairs}} pairs
    JOIN hourly own ON own.station_id = pairs.station_id
    JOIN hourly other ON other.station_id = other_id AND other.hour = own.hour
    WHERE station_key LIKE 'pws:%' AND other_key LIKE 'pws:%' AND station_key <> other_key
      AND distance_km <= 25
    GROUP BY own.station_id, own.hour, own.temp
    HAVING count(*) >= 2
)
SELECT station_id, count(*) AS hours, avg(deviation) AS mean_deviation,
       count(*) >= 24 AND abs(avg(deviation)) > 5 AS suspect
FROM deviations
GROUP BY station_id
