-- The summary figures over the rows that the enclosing statement calls hourly.
WITH periods(period, since, until) AS (
    VALUES ('1d', TIMESTAMP '2024-03-11 20:00:00', TIMESTAMP 'infinity'),
           ('7d', TIMESTAMP '2024-03-05 20:00:00', TIMESTAMP 'infinity'),
           ('30d', TIMESTAMP '2024-02-11 20:00:00', TIMESTAMP 'infinity'),
           ('ytd', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00'),
           ('all', TIMESTAMP '-infinity', TIMESTAMP 'infinity')
), wanted AS (
    SELECT DISTINCT station_id, unnest(['1d', '7d', '30d', 'ytd', 'all']) AS period FROM hourly
), figures AS (
    SELECT wanted.station_id, period, count(bucket) AS hours, max(bucket) AS last_hour,
           avg(temp_avg) AS temp_avg, min(temp_avg) AS temp_low, max(temp_avg) AS temp_high,
           avg(humidity_avg) AS humidity_avg, max(wind_speed_avg) AS wind_speed_high,
           min(wind_speed_avg) AS wind_speed_low, avg(wind_speed_avg) AS wind_speed_avg,
           max(wind_gust_max) AS wind_gust_max, avg(dew_point_avg) AS dew_point_avg,
           avg(windchill_avg) AS windchill_avg, avg(heatindex_avg) AS heatindex_avg,
           avg(pressure_trend) AS pressure_trend, max(solar_rad_max) AS solar_rad_max,
           max(uv_max) AS uv_max, 0::DOUBLE AS precip_rate,
           coalesce(sum(precip_total), 0) AS precip_total
    FROM wanted
    JOIN periods USING (period)
    LEFT JOIN hourly ON hourly.station_id = wanted.station_id AND bucket >= since AND bucket < until
    GROUP BY 1, 2
)
SELECT station_id, period, hours, last_hour,
       round_even(
           round(COLUMNS(* EXCLUDE (station_id, period, hours, last_hour)) * 100, 7), 0
       ) / 100 AS "\0"
FROM figures
