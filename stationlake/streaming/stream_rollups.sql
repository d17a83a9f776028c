WITH counted AS (
    FROM {{sources/keyed_readings}}
    QUALIFY row_number() OVER (PARTITION BY station_id, local_time ORDER BY load_seq) = 1
)
SELECT grain, station_id, date_trunc(grain, local_time)::TIMESTAMP AS local_time,
       count(*) AS readings,
       avg(avg_temp) AS temp_avg, min(avg_temp) AS temp_low, max(avg_temp) AS temp_high,
       avg(avg_humidity) AS humidity_avg, avg(avg_wnd_spd) AS wind_speed_avg,
       max(avg_wnd_gust) AS wind_gust_max, coalesce(sum(total_precip), 0) AS precip_total
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM counted)
GROUP BY 1, 2, 3
