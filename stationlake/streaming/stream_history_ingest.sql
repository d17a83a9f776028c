SELECT station_id, local_time, response_id, epoch,
       avg_temp, avg_humidity, avg_wnd_spd, pressure_max, total_precip
FROM {{sources/first_history_observations}}
