SELECT period, ts, avg(temp_avg) AS value, count(temp_avg) AS stations
FROM {{operators/chart_points}}
GROUP BY period, ts
