WITH loaded AS (
    FROM weather_raw UNION ALL BY NAME FROM {{plans/ingest/history_load}}
), fresh AS (
    WITH weather_raw AS (FROM loaded)
    FROM {{operators/rollups}} WHERE grain = 'hour'
), hourly AS (
    FROM fresh
    UNION ALL BY NAME
    FROM (SELECT *, hour AS bucket FROM {{sources/stored_hours}})
    ANTI JOIN fresh USING (station_id, bucket)
)
SELECT station_id, period, hours, last_hour, temp_avg, temp_low, temp_high, humidity_avg,
       wind_speed_avg, wind_gust_max, precip_total
FROM {{operators/period_figures}}
