WITH estimated AS (
    SELECT *, (avg_temp - 32) * 5 / 9 AS t, (avg_dewpt - 32) * 5 / 9 AS td,
           100 * exp(17.625 * td / nullif(243.04 + td, 0) - 17.625 * t / nullif(243.04 + t, 0))
               AS estimate,
           count(avg_humidity) OVER (PARTITION BY station_id) = 0 AS derived
    FROM {{sources/raw_readings}}
    WHERE station_id IS NOT NULL
)
SELECT load_seq, station_id,
       CASE WHEN NOT derived THEN avg_humidity WHEN estimate > 100 THEN 100 ELSE estimate END
           AS humidity,
       derived
FROM estimated
