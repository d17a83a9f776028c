WITH RECURSIVE links AS (
    FROM {{operators/close_pairs}} WHERE distance_km <= 2
), reached(station_key, reached_key) AS (
    SELECT station_key, station_key FROM links
    UNION
    SELECT reached.station_key, other_key FROM reached JOIN links ON links.station_key = reached_key
)
SELECT reached.station_key, min(reached_key) AS site_key, count(*) AS site_size,
       avg(lat) AS site_lat, avg(lon) AS site_lon
FROM reached JOIN {{sources/located_entries}} members ON members.station_key = reached_key
GROUP BY reached.station_key
