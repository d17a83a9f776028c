WITH readings AS (
    SELECT *, station_id IS NOT NULL AND local_time IS NOT NULL AS keyed
    FROM {{sources/raw_readings}}
), judged AS (
    SELECT load_seq, station_id, [
        CASE WHEN NOT keyed THEN 'missing_key' END,
        CASE WHEN station_id IS NOT NULL AND station_key IS NULL THEN 'unknown_station' END,
        CASE WHEN keyed AND load_seq > min(load_seq) OVER (PARTITION BY station_id, local_time)
             THEN 'duplicate' END,
        CASE WHEN keyed AND local_time < lag(local_time)
                      OVER (PARTITION BY station_id, keyed ORDER BY load_seq)
             THEN 'out_of_order' END,
        CASE WHEN avg_temp NOT BETWEEN -80 AND 140 OR avg_humidity NOT BETWEEN 1 AND 100
                  OR avg_wnd_spd NOT BETWEEN 0 AND 200
             THEN 'out_of_bounds' END,
        CASE WHEN coalesce(avg_temp, avg_humidity, avg_wnd_spd) IS NULL THEN 'no_values' END
    ] AS rules
    FROM readings LEFT JOIN station_registry ON station_key = 'pws:' || station_id
)
SELECT *, bool_or(rule <> 'out_of_order') OVER (PARTITION BY load_seq) AS quarantined
FROM (SELECT load_seq, unnest(rules) AS rule, station_id FROM judged)
WHERE rule IS NOT NULL
