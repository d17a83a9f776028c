WITH hourly AS (FROM {{operators/rollups}} WHERE grain = 'hour')
SELECT * EXCLUDE (hours, last_hour) FROM {{operators/period_figures}}
