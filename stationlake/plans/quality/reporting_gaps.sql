WITH intervals AS (
    SELECT station_id, epoch,
           epoch - lag(epoch) OVER (PARTITION BY station_id ORDER BY epoch) AS gap
    FROM (SELECT DISTINCT station_id, epoch FROM weather_raw)
    WHERE station_id IS NOT NULL AND epoch IS NOT NULL
), usual AS (
    SELECT station_id, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS usual_seconds
    FROM intervals
    WHERE gap IS NOT NULL
    GROUP BY station_id
)
SELECT station_id, to_timestamp(epoch - gap) AS gap_start_utc, to_timestamp(epoch) AS gap_end_utc,
       gap AS gap_seconds, usual_seconds
FROM intervals JOIN usual USING (station_id)
WHERE gap > 3 * usual_seconds AND gap > 3600
