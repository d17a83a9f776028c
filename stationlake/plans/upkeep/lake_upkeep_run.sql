WITH seeds AS (
    SELECT 'weather_raw' AS table_name, station_id, local_time AS bucket, local_time,
           avg_temp AS temp_avg, total_precip AS precip_total, load_seq AS precedence
    FROM weather_raw
    UNION ALL
    SELECT 'stored_hourly', station_id, hour::TIMESTAMP, coalesce(local_time, hour::TIMESTAMP),
           temp_avg, precip_total, 1
    FROM stored_hourly
    UNION ALL
    SELECT 'stored_daily', station_id, date::TIMESTAMP, coalesce(local_time, date::TIMESTAMP),
           temp_avg, precip_total, 1
    FROM stored_daily
), kept AS (
    SELECT * REPLACE (if(isnan(temp_avg), NULL, temp_avg) AS temp_avg,
                      if(isnan(precip_total), NULL, precip_total) AS precip_total)
    FROM seeds
    WHERE station_id <> 'XHUBAA01' AND bucket IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, station_id, bucket ORDER BY precedence) = 1
), fresh AS (
    SELECT if(grain = 'hour', 'stored_hourly', 'stored_daily'), station_id,
           date_trunc(grain, bucket)::TIMESTAMP AS start, start, avg(temp_avg), sum(precip_total), 0
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM kept WHERE table_name = 'weather_raw')
    GROUP BY 1, 2, 3
), upserted AS (
    FROM (FROM kept UNION ALL FROM fresh)
    QUALIFY row_number() OVER (PARTITION BY table_name, station_id, bucket ORDER BY precedence) = 1
), afterwards AS (
    SELECT table_name, station_id, count(*) AS rows_after, max(local_time) AS latest_time,
           avg(temp_avg) AS temp_avg, sum(precip_total) AS precip_total
    FROM upserted
    GROUP BY ALL
)
SELECT table_name, station_id, coalesce(rows_before, 0) AS rows_before,
       coalesce(rows_after, 0) AS rows_after, latest_time, temp_avg,
       coalesce(precip_total, 0) AS precip_total
FROM (SELECT table_name, station_id, count(*) AS rows_before FROM seeds GROUP BY ALL)
FULL JOIN afterwards USING (table_name, station_id)
