SELECT DISTINCT station_key, lower(entry.key) AS provider, upper(entry.value) AS code
FROM (SELECT station_key, unnest(map_entries(ids)) AS entry FROM station_registry)
WHERE entry.value <> ''
