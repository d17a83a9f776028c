SELECT station_id, period, ts,
       (row_number() OVER (PARTITION BY station_id, period ORDER BY ts))::INTEGER AS position,
       temp_avg AS value
FROM {{operators/chart_points}}
