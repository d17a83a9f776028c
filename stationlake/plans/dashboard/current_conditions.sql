SELECT response_id, e IS NULL AS expired, e->>'stationID' AS station_id,
       e->>'obsTimeLocal' AS timestamp_local, e->>'obsTimeUtc' AS timestamp_utc,
       TRY_CAST(e->>'humidity' AS DOUBLE) AS humidity,
       TRY_CAST(e->>'uv' AS DOUBLE) AS uv,
       TRY_CAST(e->>'solarRadiation' AS DOUBLE) AS solar_radiation,
       TRY_CAST(e->>'winddir' AS DOUBLE) AS wind_dir,
       TRY_CAST(i->>'temp' AS DOUBLE) AS temp,
       TRY_CAST(i->>'dewpt' AS DOUBLE) AS dew_point,
       TRY_CAST(i->>'windSpeed' AS DOUBLE) AS wind_speed,
       TRY_CAST(i->>'windGust' AS DOUBLE) AS wind_gust,
       TRY_CAST(i->>'windChill' AS DOUBLE) AS wind_chill,
       TRY_CAST(i->>'heatIndex' AS DOUBLE) AS heat_index,
       TRY_CAST(i->>'pressure' AS DOUBLE) AS pressure,
       TRY_CAST(i->>'precipRate' AS DOUBLE) AS precip,
       TRY_CAST(i->>'precipTotal' AS DOUBLE) AS precip_total,
       TRY_CAST(i->>'elev' AS DOUBLE) AS elev
FROM {{sources/current_polls}}
