-- The rows of all three networks in metric units.
SELECT 'PWS' AS source, load_seq AS row_id, station_id, to_timestamp(epoch) AS time_utc,
       (avg_temp - 32) * 5 / 9 AS temp_c, (avg_dewpt - 32) * 5 / 9 AS dewpoint_c,
       avg_wnd_spd / 2.236936 AS wind_mps, avg_wnd_gust / 2.236936 AS gust_mps,
       pressure_max * 33.8639 AS pressure_hpa, NULL::DOUBLE AS sea_temp_c
FROM {{sources/raw_readings}}
UNION ALL
SELECT 'BUOY', reading_id, station_id, time_utc, atmp, dewp, wspd, gst, pres, wtmp
FROM {{sources/buoy_numbers}}
WHERE feed = 'stdmet'
UNION ALL
SELECT 'METAR', *, NULL FROM {{sources/airport_observations}}
