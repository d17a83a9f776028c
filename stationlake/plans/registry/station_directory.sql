SELECT station_key, kind,
       coalesce(
           [names[provider] FOR provider IN preferred_name_order IF names[provider] <> ''][1],
           [entry.value FOR entry IN list_sort(map_entries(names)) IF entry.value <> ''][1]
       ) AS display_name,
       list_sort(coalesce(map_entries(ids), [])) AS ids,
       if(isnan(location.lat), NULL, location.lat) AS lat,
       if(isnan(location.lon), NULL, location.lon) AS lon
FROM station_registry
