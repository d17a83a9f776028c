SELECT cell_degrees, floor(lon / cell_degrees)::INTEGER AS cell_x,
       floor(lat / cell_degrees)::INTEGER AS cell_y, kind, count(*) AS stations,
       avg(lat) AS lat, avg(lon) AS lon, max(last_obs_utc) AS last_obs_utc
FROM (SELECT *, unnest([16, 4, 1]) AS cell_degrees FROM {{sources/located_entries}})
LEFT JOIN {{sources/station_activity}} USING (station_key)
GROUP BY 1, 2, 3, 4
