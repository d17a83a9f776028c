WITH winners AS (
    FROM {{sources/metric_observations}}
    WHERE station_id IS NOT NULL AND time_utc IS NOT NULL
      AND list_count([temp_c, dewpoint_c, wind_mps, pressure_hpa]) >= 2
    QUALIFY row_number() OVER (PARTITION BY source, station_id, time_utc ORDER BY row_id DESC) = 1
), limited AS (
    SELECT *, [
        CASE WHEN temp_c IS NOT NULL THEN least(greatest(temp_c, -60), 60) END,
        CASE WHEN dewpoint_c IS NOT NULL THEN least(greatest(dewpoint_c, -60), 60) END,
        CASE WHEN wind_mps IS NOT NULL THEN least(greatest(wind_mps, 0), 90) END,
        CASE WHEN pressure_hpa IS NOT NULL THEN least(greatest(pressure_hpa, 850), 1100) END
    ] AS kept
    FROM winners
)
SELECT source, station_id, time_utc,
       kept[1] AS temp_c, kept[2] AS dewpoint_c, kept[3] AS wind_mps, kept[4] AS pressure_hpa,
       kept IS DISTINCT FROM [temp_c, dewpoint_c, wind_mps, pressure_hpa] AS clamped
FROM limited
