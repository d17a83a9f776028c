SELECT station_id, time_utc, wvht, dpd, apd, mwd, wtmp, vis, ptdy, tide,
       TIMESTAMPTZ '2024-03-12 20:00:00+00' AS ingested_at
FROM {{sources/buoy_combined_feeds}}
WHERE epoch(time_utc) % 3600 = 600
