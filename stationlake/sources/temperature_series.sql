-- The first loaded temperature of each station and epoch.
SELECT load_seq, station_id, epoch, avg_temp
FROM {{sources/raw_readings}}
WHERE station_id IS NOT NULL AND epoch IS NOT NULL AND avg_temp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, epoch ORDER BY load_seq) = 1
