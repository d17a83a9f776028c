-- All pairs of located entries within half a degree of latitude, with their distance.
SELECT a.station_key, a.station_id, b.station_key AS other_key, b.station_id AS other_id,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
       ))) AS distance_km
FROM {{sources/located_entries}} a
JOIN {{sources/located_entries}} b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5
