WITH calls AS (
    SELECT seq, lower(kind) || ':' || upper(code) AS station_key, NULL AS kind,
           [{'key': lower(e.key), 'value': upper(e.value)}
               FOR e IN map_entries(ids_by_provider) IF e.value <> ''] AS ids,
           [{'key': lower(e.key), 'value': e.value}
               FOR e IN map_entries(name_by_provider) IF e.value <> ''] AS names,
           map_entries(meta) AS meta,
           CASE WHEN NOT isnan(lat + lon) THEN {'lat': lat, 'lon': lon} END AS location,
           nullif([lower(p) FOR p IN preferred_name_order], []) AS name_order
    FROM station_updates
    WHERE action = 'upsert'
    UNION ALL
    SELECT seq, canonical_key, NULL, [{'key': lower(provider), 'value': upper(provider_id)}],
           NULL, NULL, NULL, NULL
    FROM station_updates
    WHERE action = 'link' AND provider IS NOT NULL AND provider_id IS NOT NULL
    UNION ALL
    -- A stored entry acts as a call that came before all others.
    SELECT (SELECT coalesce(min(seq), 0) - 1 FROM station_updates), station_key, kind,
           map_entries(ids), map_entries(names), map_entries(meta), location,
           coalesce(preferred_name_order, [])
    FROM station_registry
), histories AS (
    SELECT station_key, coalesce(max(kind), split_part(station_key, ':', 1)) AS kind,
           [
               flatten(list(coalesce(ids, []) ORDER BY seq)),
               flatten(list(coalesce(names, []) ORDER BY seq)),
               flatten(list(coalesce(meta, []) ORDER BY seq))
           ] AS settings,
           arg_max(location, seq) AS location, arg_max(name_order, seq) AS name_order
    FROM calls
    WHERE station_key IS NOT NULL
    GROUP BY station_key
), settled AS (
    SELECT *,
           list_transform(settings, lambda entries: list_sort(list_filter(
               entries, lambda e, n: NOT list_contains([l.key FOR l IN entries[n + 1:]], e.key)
           ))) AS maps
    FROM histories
)
SELECT station_key, kind, maps[1] AS ids, maps[2] AS names,
       if(isnan(location.lat), NULL, location.lat) AS lat,
       if(isnan(location.lon), NULL, location.lon) AS lon,
       maps[3] AS meta, coalesce(name_order, ['twc', 'awc', 'ndbc']) AS preferred_name_order
FROM settled
