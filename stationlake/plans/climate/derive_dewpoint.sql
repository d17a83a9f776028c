SELECT load_seq, station_id, 243.04 * g / nullif(17.625 - g, 0) AS dewpoint_c,
       (avg_dewpt - 32) * 5 / 9 AS reported_dewpoint_c
FROM (
    SELECT *, (avg_temp - 32) * 5 / 9 AS t,
           17.625 * t / nullif(243.04 + t, 0)
               + ln(CASE WHEN avg_humidity > 0 THEN avg_humidity / 100 END) AS g
    FROM {{sources/raw_readings}}
)
