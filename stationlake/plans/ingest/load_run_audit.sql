WITH responses AS (
    SELECT response_id, len(elements) AS size,
           to_timestamp(floor(epoch(fetched_at) / 10800) * 10800) AS run_start,
           document IS NULL AND status IS DISTINCT FROM 204 AS failed
    FROM {{sources/history_envelopes}}
), loadable AS (
    SELECT run_start, station_id, local_time
    FROM {{sources/history_observations}} JOIN responses USING (response_id)
    WHERE station_id IS NOT NULL AND local_time IS NOT NULL
), inserted AS (
    SELECT min(run_start) AS run_start
    FROM loadable ANTI JOIN weather_raw USING (station_id, local_time)
    GROUP BY station_id, local_time
), runs AS (
    SELECT run_start, count(*) AS responses, count(*) FILTER (failed) AS errors,
           sum(size)::BIGINT AS rows_read
    FROM responses
    GROUP BY run_start
)
SELECT *,
       rows_read - (SELECT count(*) FROM loadable WHERE run_start = runs.run_start)
           AS rows_rejected,
       (SELECT count(*) FROM inserted WHERE run_start = runs.run_start) AS rows_inserted,
       (SELECT count(*) FROM loadable WHERE run_start = runs.run_start)
           - (SELECT count(*) FROM inserted WHERE run_start = runs.run_start) AS rows_duplicate,
       CASE errors WHEN 0 THEN 'ok' WHEN responses THEN 'failed' ELSE 'partial' END AS status
FROM runs
