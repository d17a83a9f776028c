SELECT station_key, kind, substr(station_key, strpos(station_key, ':') + 1) AS station_id,
       location.lat AS lat, location.lon AS lon
FROM station_registry
WHERE isfinite(location.lat) AND isfinite(location.lon)
