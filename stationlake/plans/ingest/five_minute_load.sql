SELECT alias AS station_id, local_time,
       TRY_CAST(i->>'temp' AS DOUBLE) AS temp_avg,
       TRY_CAST(i->>'tempLow' AS DOUBLE) AS temp_low,
       TRY_CAST(i->>'tempHigh' AS DOUBLE) AS temp_high,
       TRY_CAST(i->>'humidity' AS DOUBLE) AS humidity_avg,
       TRY_CAST(i->>'windSpeed' AS DOUBLE) AS wind_speed_high,
       wind_speed_high AS wind_speed_low,
       wind_speed_high AS wind_speed_avg,
       TRY_CAST(i->>'windGust' AS DOUBLE) AS wind_gust_max,
       TRY_CAST(i->>'dewpt' AS DOUBLE) AS dew_point_avg,
       TRY_CAST(i->>'windChill' AS DOUBLE) AS windchill_avg,
       TRY_CAST(i->>'heatIndex' AS DOUBLE) AS heatindex_avg,
       TRY_CAST(e->>'pressureTrend' AS DOUBLE) AS pressure_trend,
       TRY_CAST(e->>'solarRadiationHigh' AS DOUBLE) AS solar_rad_max,
       TRY_CAST(e->>'uvHigh' AS DOUBLE) AS uv_max,
       TRY_CAST(i->>'precipRate' AS DOUBLE) AS precip_rate,
       TRY_CAST(i->>'precipTotal' AS DOUBLE) AS precip_total
FROM {{sources/day_poll_elements}}
QUALIFY row_number() OVER (PARTITION BY alias, local_time ORDER BY response_id, position) = 1
