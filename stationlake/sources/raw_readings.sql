-- The raw table with NaN as null.
SELECT load_seq, station_id, local_time, utc_time, epoch, tz,
       if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon, qcstatus,
       CASE WHEN NOT isnan(COLUMNS('avg_.*|.*_max|.*_min|pressure_trend|.*precip.*'))
            THEN COLUMNS('avg_.*|.*_max|.*_min|pressure_trend|.*precip.*') END AS "\0"
FROM weather_raw
