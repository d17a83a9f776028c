SELECT station_id, period,
       coalesce(list(strftime(ts, '%Y-%m-%d %H:%M') ORDER BY ts) FILTER (ts IS NOT NULL), [])
           AS timestamps,
       coalesce(list(wind_gust_max ORDER BY ts) FILTER (ts IS NOT NULL), []) AS metric_values
FROM (
    SELECT DISTINCT station_id, unnest(['1d', '7d', '30d', 'ytd']) AS period
    FROM {{sources/keyed_readings}}
)
LEFT JOIN {{operators/chart_points}} USING (station_id, period)
GROUP BY station_id, period
