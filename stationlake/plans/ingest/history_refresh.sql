WITH readings AS (
    SELECT * EXCLUDE (load_seq) FROM {{sources/keyed_readings}}
    UNION ALL BY NAME
    SELECT * FROM {{plans/ingest/history_load}}
)
SELECT grain, station_id, date_trunc(grain, local_time)::TIMESTAMP AS local_time,
       avg(avg_temp) AS temp_avg, min(avg_temp) AS temp_low, max(avg_temp) AS temp_high,
       avg(avg_humidity) AS humidity_avg, avg(avg_wnd_spd) AS wind_speed_avg,
       max(avg_wnd_gust) AS wind_gust_max, coalesce(sum(total_precip), 0) AS precip_total
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM readings)
GROUP BY 1, 2, 3
