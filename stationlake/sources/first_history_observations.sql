-- The first observation to arrive for each station and local time.
SELECT * FROM {{sources/history_observations}}
WHERE station_id IS NOT NULL AND local_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, local_time ORDER BY response_id, position) = 1
