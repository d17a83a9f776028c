SELECT * FROM {{sources/buoy_numbers}}
QUALIFY row_number() OVER (PARTITION BY station_id, feed, time_utc ORDER BY reading_id DESC) = 1
