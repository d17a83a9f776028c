SELECT e->>'stationID' AS station_id, local_time,
       TRY_CAST(i->>'temp' AS DOUBLE) AS temp,
       TRY_CAST(e->>'humidity' AS DOUBLE) AS humidity,
       TRY_CAST(i->>'windspeedAvg' AS DOUBLE) AS wind_speed,
       TRY_CAST(i->>'windgustHigh' AS DOUBLE) AS wind_gust,
       TRY_CAST(i->>'dewptAvg' AS DOUBLE) AS dew_point,
       TRY_CAST(i->>'windchillAvg' AS DOUBLE) AS windchill,
       TRY_CAST(i->>'heatindexAvg' AS DOUBLE) AS heatindex,
       TRY_CAST(i->>'pressureMax' AS DOUBLE) AS pressure,
       TRY_CAST(i->>'precipRate' AS DOUBLE) AS precip_rate,
       TRY_CAST(i->>'precipTotal' AS DOUBLE) AS precip_total,
       TRY_CAST(e->>'solarRadiationHigh' AS DOUBLE) AS solar_radiation,
       TRY_CAST(e->>'uvHigh' AS DOUBLE) AS uv
FROM {{sources/day_poll_elements}}
WHERE station_id IS NOT NULL AND coalesce(json_type(e, '$.imperial'), 'OBJECT') = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY station_id, local_time ORDER BY response_id, position) = 1
