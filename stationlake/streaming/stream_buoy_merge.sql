SELECT station_id, feed, time_utc, file_id,
       wdir, wspd, gst, wvht, dpd, apd, mwd, pres, atmp, wtmp, dewp
FROM {{plans/marine/buoy_text_load}}
QUALIFY row_number() OVER (
    PARTITION BY station_id, feed, time_utc ORDER BY file_id DESC, line_no DESC
) = 1
