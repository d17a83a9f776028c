SELECT station_id, time_utc, wdir, wspd, gst, pres, atmp, dewp,
       TIMESTAMPTZ '2024-03-12 20:00:00+00' AS ingested_at
FROM {{sources/buoy_combined_feeds}}
