SELECT * FROM {{sources/raw_readings}}
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY local_time DESC NULLS LAST, load_seq
) = 1
