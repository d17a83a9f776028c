WITH records AS {{sources/buoy_combined_feeds}},
filled AS (
    SELECT station_id, time_utc, name,
           name IN ('wdir', 'wspd', 'gst', 'pres', 'atmp', 'dewp') AS air
    FROM (UNPIVOT records ON COLUMNS(* EXCLUDE (station_id, time_utc)))
    WHERE air OR epoch(time_utc) % 3600 BETWEEN 420 AND 780
), active AS (
    SELECT station_id, air, count(DISTINCT name) AS sensors FROM filled GROUP BY ALL
), populated AS (
    SELECT station_id, air, time_utc
    FROM filled JOIN active USING (station_id, air)
    GROUP BY station_id, air, time_utc, sensors
    HAVING count(*) >= 0.3 * sensors
)
SELECT substr(station_key, 6) AS station_id,
       count(*) FILTER (air) AS air_populated, count(*) FILTER (NOT air) AS ocean_10_populated
FROM station_registry LEFT JOIN populated ON station_key = 'ndbc:' || populated.station_id
WHERE station_key LIKE 'ndbc:%'
GROUP BY station_key
