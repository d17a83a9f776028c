SELECT load_seq, station_id, local_time,
       date_trunc('hour', local_time) AS hour, local_time::DATE AS day
FROM weather_raw
