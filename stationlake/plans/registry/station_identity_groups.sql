WITH RECURSIVE claims AS {{plans/registry/id_claims}},
links AS (
    SELECT a.station_key, b.station_key AS other_key
    FROM claims a JOIN claims b USING (provider, code)
), reached(station_key, reached_key) AS (
    SELECT station_key, station_key FROM station_registry
    UNION
    SELECT reached.station_key, other_key FROM reached JOIN links ON links.station_key = reached_key
)
SELECT station_key, min(reached_key) AS group_key, count(*) AS group_size
FROM reached
GROUP BY station_key
