-- The buoy records that have a time, with their measures as numbers.
SELECT reading_id, station_id, feed, time_utc,
       TRY_CAST(
           nullif(COLUMNS(* EXCLUDE (reading_id, station_id, feed, time_utc)), 'nan') AS DOUBLE
       ) AS "\0"
FROM buoy_readings
WHERE time_utc IS NOT NULL
