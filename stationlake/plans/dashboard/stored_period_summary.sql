WITH stored AS (
    SELECT station_id, coalesce(local_time, hour::TIMESTAMP) AS bucket,
           CASE WHEN NOT isnan(COLUMNS('.*_(avg|min|max|total)'))
                THEN COLUMNS('.*_(avg|min|max|total)') END AS "\0"
    FROM stored_hourly
), hourly AS (
    SELECT *, pressure_avg AS pressure_trend FROM stored
)
SELECT * EXCLUDE (hours, last_hour) FROM {{operators/period_figures}}
