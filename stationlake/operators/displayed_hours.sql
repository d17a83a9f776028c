SELECT station_id, bucket AS local_time, temp_avg, humidity_avg, dew_point_avg, wind_speed_avg,
       wind_gust_max, windchill_avg, heatindex_avg, precip_total, pressure_trend AS pressure_avg
FROM {{operators/rollups}}
WHERE grain = 'hour'
