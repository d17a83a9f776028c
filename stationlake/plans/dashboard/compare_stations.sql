WITH points AS (
    FROM {{operators/chart_points}} WHERE period = '7d'
), ranked AS (
    SELECT station_id, row_number() OVER (ORDER BY sum(readings) DESC, station_id) AS place
    FROM points
    GROUP BY station_id
)
SELECT ts,
       (SELECT station_id FROM ranked WHERE place = 1) AS station_1,
       (SELECT station_id FROM ranked WHERE place = 2) AS station_2,
       (SELECT station_id FROM ranked WHERE place = 3) AS station_3,
       max(temp_avg) FILTER (place = 1) AS value_1,
       max(temp_avg) FILTER (place = 2) AS value_2,
       max(temp_avg) FILTER (place = 3) AS value_3
FROM points JOIN ranked USING (station_id)
GROUP BY ts
HAVING min(place) = 1
