SELECT * EXCLUDE (report_id)
FROM {{sources/airport_observations}}
WHERE time_utc IS NOT NULL AND 'icao:' || station_id IN (SELECT station_key FROM station_registry)
QUALIFY row_number() OVER (PARTITION BY station_id, time_utc ORDER BY report_id DESC) = 1
