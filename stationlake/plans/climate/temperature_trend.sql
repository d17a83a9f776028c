SELECT station_id, date_trunc('month', date)::DATE AS month_start, count(*) AS days,
       avg(temp) AS temp_mean,
       CASE WHEN count(*) > 1 THEN regr_slope(temp, day(date)) END AS slope_per_day
FROM (
    SELECT station_id, local_time::DATE AS date, avg(avg_temp) AS temp
    FROM {{sources/keyed_readings}}
    WHERE avg_temp BETWEEN -80 AND 140
    GROUP BY 1, 2
)
GROUP BY 1, 2
