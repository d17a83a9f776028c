SELECT provider, row_id, code, station_key
FROM (
    SELECT 'twc' AS provider, load_seq AS row_id, nullif(upper(station_id), '') AS code
    FROM weather_raw
    UNION ALL
    SELECT 'ndbc', reading_id, nullif(upper(station_id), '') FROM buoy_readings
    UNION ALL
    SELECT 'awc', report_id, station_id FROM {{sources/airport_observations}}
)
LEFT JOIN {{plans/registry/provider_id_index}} USING (provider, code)
