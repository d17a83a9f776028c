WITH sourced AS (
    SELECT *, coalesce(date_time, obs_time) AS whole,
           CASE WHEN date_time IS NOT NULL THEN 'date_time'
                WHEN obs_time IS NOT NULL THEN 'obs_time' ELSE 'parts' END AS time_source,
           printf('%04d-%02d-%02d %02d:%02d:00',
                  year + CASE WHEN year < 70 THEN 2000 WHEN year < 100 THEN 1900 ELSE 0 END,
                  month, day, coalesce(hour, 0), coalesce(minute, 0)) AS from_parts
    FROM buoy_archive
), timed AS (
    SELECT *, TRY_CAST(replace(coalesce(whole, from_parts), 'Z', '') ||
                       if(length(whole) > 20, '', '+00:00') AS TIMESTAMPTZ) AS time_utc
    FROM sourced
), measured AS (
    SELECT station_id, time_utc, record_id, time_source, atmp AS temp_c, dewp AS dewpoint_c,
           wdir AS wind_dir, wspd AS wind_mps, gst AS gust_mps, pres AS pressure_hpa,
           wtmp AS sea_temp_c
    FROM timed
    WHERE time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, time_utc ORDER BY record_id DESC) = 1
)
SELECT station_id, time_utc, record_id, time_source,
       TRY_CAST(nullif(COLUMNS('.*_(c|dir|mps|hpa)$'), 'nan') AS DOUBLE) AS "\0"
FROM measured
