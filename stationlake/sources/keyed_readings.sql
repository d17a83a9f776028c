SELECT * FROM {{sources/raw_readings}} WHERE station_id IS NOT NULL AND local_time IS NOT NULL
