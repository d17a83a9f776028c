WITH official AS (
    SELECT station_id AS airport_id, epoch(time_utc) AS reported,
           arg_max(temp_c, report_id) * 9 / 5 + 32 AS airport_temp
    FROM {{sources/airport_observations}}
    WHERE time_utc IS NOT NULL AND temp_c IS NOT NULL
    GROUP BY 1, 2
), closest AS (
    SELECT station_id, other_id AS airport_id, distance_km
    FROM {{operators/close_pairs}}
    WHERE station_key LIKE 'pws:%' AND distance_km <= 50
      AND other_key IN (SELECT 'icao:' || airport_id FROM official)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, other_id) = 1
), errors AS (
    SELECT station_id, avg_temp - airport_temp AS error
    FROM (FROM weather_raw JOIN closest USING (station_id)) readings
    ASOF JOIN official ON official.airport_id = readings.airport_id AND epoch >= reported
    WHERE avg_temp BETWEEN -80 AND 140 AND epoch - reported <= 5400
)
SELECT station_id, airport_id, distance_km, count(error) AS pairs,
       avg(error) AS bias_f, avg(abs(error)) AS mean_abs_error_f
FROM {{sources/located_entries}}
LEFT JOIN closest USING (station_id)
LEFT JOIN errors USING (station_id)
WHERE station_key LIKE 'pws:%'
GROUP BY 1, 2, 3
