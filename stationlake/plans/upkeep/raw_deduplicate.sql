SELECT station_id, local_time, min(load_seq) AS load_seq,
       arg_min_null(COLUMNS('^(epoch|avg_temp|avg_humidity|avg_wnd_spd)$'), load_seq) AS "\1",
       count(*) AS copies,
       count(DISTINCT (epoch, avg_temp, avg_humidity, avg_wnd_spd)) > 1 AS conflicting
FROM {{sources/keyed_readings}}
GROUP BY station_id, local_time
