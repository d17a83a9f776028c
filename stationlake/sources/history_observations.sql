-- Every element of every readable history response, flattened to the raw table's columns.
SELECT response_id, position,
       e->>'stationID' AS station_id,
       try_strptime(e->>'obsTimeLocal', '%Y-%m-%d %H:%M:%S') AS local_time,
       e->>'obsTimeUtc' AS utc_time,
       TRY_CAST(e->>'epoch' AS BIGINT) AS epoch,
       e->>'tz' AS tz,
       TRY_CAST(e->>'lat' AS DOUBLE) AS lat,
       TRY_CAST(e->>'lon' AS DOUBLE) AS lon,
       e->>'qcStatus' AS qcstatus,
       TRY_CAST(i->>'tempAvg' AS DOUBLE) AS avg_temp,
       TRY_CAST(i->>'tempHigh' AS DOUBLE) AS temp_max,
       TRY_CAST(i->>'tempLow' AS DOUBLE) AS temp_min,
       TRY_CAST(e->>'humidityAvg' AS DOUBLE) AS avg_humidity,
       TRY_CAST(e->>'humidityHigh' AS DOUBLE) AS humidity_max,
       TRY_CAST(e->>'humidityLow' AS DOUBLE) AS humidity_min,
       TRY_CAST(i->>'dewptAvg' AS DOUBLE) AS avg_dewpt,
       TRY_CAST(i->>'dewptHigh' AS DOUBLE) AS dewpt_max,
       TRY_CAST(i->>'dewptLow' AS DOUBLE) AS dewpt_min,
       TRY_CAST(i->>'heatindexAvg' AS DOUBLE) AS avg_heat_indx,
       TRY_CAST(i->>'heatindexHigh' AS DOUBLE) AS heat_index_max,
       TRY_CAST(i->>'heatindexLow' AS DOUBLE) AS heat_index_min,
       TRY_CAST(i->>'windchillAvg' AS DOUBLE) AS avg_wnd_chill,
       TRY_CAST(i->>'windchillHigh' AS DOUBLE) AS wnd_chill_max,
       TRY_CAST(i->>'windchillLow' AS DOUBLE) AS wnd_chill_min,
       TRY_CAST(i->>'windspeedAvg' AS DOUBLE) AS avg_wnd_spd,
       TRY_CAST(i->>'windspeedHigh' AS DOUBLE) AS wnd_spd_max,
       TRY_CAST(i->>'windspeedLow' AS DOUBLE) AS wnd_spd_min,
       TRY_CAST(i->>'windgustAvg' AS DOUBLE) AS avg_wnd_gust,
       TRY_CAST(i->>'windgustHigh' AS DOUBLE) AS wnd_gust_max,
       TRY_CAST(i->>'windgustLow' AS DOUBLE) AS wnd_gust_min,
       TRY_CAST(e->>'winddirAvg' AS DOUBLE) AS avg_wnd_dir,
       TRY_CAST(i->>'pressureMax' AS DOUBLE) AS pressure_max,
       TRY_CAST(i->>'pressureMin' AS DOUBLE) AS pressure_min,
       TRY_CAST(i->>'pressureTrend' AS DOUBLE) AS pressure_trend,
       TRY_CAST(i->>'precipRate' AS DOUBLE) AS precip_rate,
       TRY_CAST(i->>'precipTotal' AS DOUBLE) AS total_precip,
       TRY_CAST(e->>'solarRadiationHigh' AS DOUBLE) AS solar_rad_max,
       TRY_CAST(e->>'uvHigh' AS DOUBLE) AS uv_max
FROM (
    SELECT *, json_extract(e, '$.imperial') AS i
    FROM (
        SELECT response_id, generate_subscripts(elements, 1) AS position, unnest(elements) AS e
        FROM {{sources/history_envelopes}}
    )
)
