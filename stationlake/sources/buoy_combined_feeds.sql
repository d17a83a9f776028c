-- Per station and time, each measure of the standard feed or else of the continuous-wind feed.
SELECT station_id, time_utc,
       arg_max(COLUMNS(* EXCLUDE (reading_id, station_id, feed, time_utc)), feed = 'stdmet')
           AS "\0"
FROM {{sources/buoy_last_deliveries}}
WHERE feed IN ('stdmet', 'cwind')
GROUP BY station_id, time_utc
