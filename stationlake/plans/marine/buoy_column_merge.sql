WITH records AS {{sources/buoy_last_deliveries}}
SELECT station_id, time_utc,
       if(b.feed IS NULL, s.wdir, b.wdir) AS wdir,
       if(b.feed IS NULL, s.wspd, b.wspd) AS wspd,
       if(b.feed IS NULL, s.gst, b.gst) AS gst,
       s.pres, s.atmp, s.dewp,
       CASE WHEN b.feed IS NULL THEN 'kept' WHEN s.feed IS NULL THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM (FROM records WHERE feed = 'stdmet') s
FULL JOIN (FROM records WHERE feed = 'cwind') b USING (station_id, time_utc)
