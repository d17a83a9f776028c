SELECT * FROM {{operators/displayed_hours}} WHERE local_time >= TIMESTAMP '2024-03-10 20:00:00'
