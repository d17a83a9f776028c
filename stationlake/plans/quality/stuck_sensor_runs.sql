WITH marked AS (
    SELECT *, coalesce(avg_temp <> lag(avg_temp) OVER w OR epoch - lag(epoch) OVER w > 7200, true)
               AS starts
    FROM {{sources/temperature_series}}
    WINDOW w AS (PARTITION BY station_id ORDER BY epoch)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY station_id ORDER BY epoch) AS run FROM marked
)
SELECT station_id, to_timestamp(min(epoch)) AS start_utc, to_timestamp(max(epoch)) AS end_utc,
       count(*) AS readings, min(avg_temp) AS avg_temp
FROM numbered
GROUP BY station_id, run
HAVING max(epoch) - min(epoch) >= 21600
