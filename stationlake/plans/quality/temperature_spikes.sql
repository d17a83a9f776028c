SELECT load_seq, station_id, to_timestamp(epoch) AS time_utc, avg_temp,
       lag(avg_temp) OVER w AS previous_temp, lead(avg_temp) OVER w AS next_temp
FROM {{sources/temperature_series}}
WINDOW w AS (PARTITION BY station_id ORDER BY epoch)
QUALIFY epoch - lag(epoch) OVER w <= 7200 AND lead(epoch) OVER w - epoch <= 7200
    AND greatest(
        avg_temp - greatest(previous_temp, next_temp), least(previous_temp, next_temp) - avg_temp
    ) > 15 + 1e-9
