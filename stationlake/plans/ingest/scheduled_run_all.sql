WITH landed AS (
    SELECT min(response_id) AS response_id
    FROM {{sources/history_envelopes}}
    WHERE len(elements) > 0
    GROUP BY alias, file_name
), stored AS (
    SELECT station_id, local_time FROM {{sources/keyed_readings}}
), loaded AS (
    SELECT station_id, local_time
    FROM {{sources/history_observations}} o SEMI JOIN landed USING (response_id)
    WHERE station_id IS NOT NULL AND local_time IS NOT NULL
    EXCEPT
    FROM stored
), readings AS (
    FROM stored UNION ALL FROM loaded
)
SELECT 1 AS step_no, 'land' AS step, 'ok' AS status, count(*) AS rows_written FROM landed
UNION ALL
SELECT 2, 'load_raw', 'ok', count(*) FROM loaded
UNION ALL
SELECT 3, 'load_recent', 'ok', count(*) FROM {{sources/recent_flat_readings}}
UNION ALL
SELECT 4, 'daily', 'ok', count(DISTINCT (station_id, local_time::DATE)) FROM readings
UNION ALL
SELECT 5, 'hourly', 'ok', count(DISTINCT (station_id, date_trunc('hour', local_time))) FROM readings
UNION ALL
SELECT 6, 'sales', 'ok', count(*) FROM sale_entries
