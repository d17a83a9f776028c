-- The objects in the readable day files of the last three days.
SELECT file_path, split_part(file_path, '/', 1) AS station_id,
       try_strptime(e->>'obsTimeLocal', '%Y-%m-%d %H:%M:%S') AS local_time,
       TRY_CAST(e->>'$."imperial.temp"' AS DOUBLE) AS temp,
       TRY_CAST(e->>'humidity' AS DOUBLE) AS humidity,
       TRY_CAST(e->>'$."imperial.windSpeed"' AS DOUBLE) AS wind_speed,
       TRY_CAST(e->>'$."imperial.precipRate"' AS DOUBLE) AS precip_rate
FROM (
    SELECT file_path,
           unnest(json_extract(CASE WHEN json_valid(content) THEN content END, '$[*]')) AS e
    FROM day_files
    WHERE regexp_full_match(file_path, '[^/]+/2024031[012]\.json')
)
WHERE json_type(e) = 'OBJECT'
