-- Every measure of every station-hour and station-day.
SELECT grain, station_id, date_trunc(grain, local_time)::TIMESTAMP AS bucket, count(*) AS readings,
       avg(avg_temp) AS temp_avg, min(avg_temp) AS temp_low, max(avg_temp) AS temp_high,
       avg(avg_humidity) AS humidity_avg,
       min(avg_humidity) AS humidity_min, max(avg_humidity) AS humidity_max,
       avg(avg_wnd_spd) AS wind_speed_avg,
       min(avg_wnd_spd) AS wind_speed_low, max(avg_wnd_spd) AS wind_speed_high,
       max(avg_wnd_gust) AS wind_gust_max, avg(avg_dewpt) AS dew_point_avg,
       avg(avg_wnd_chill) AS windchill_avg, avg(avg_heat_indx) AS heatindex_avg,
       avg(pressure_trend) AS pressure_trend,
       max(pressure_max) AS pressure_max, min(pressure_min) AS pressure_min,
       coalesce(sum(total_precip), 0) AS precip_total,
       max(solar_rad_max) AS solar_rad_max, max(uv_max) AS uv_max
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {{sources/keyed_readings}})
GROUP BY 1, 2, 3
