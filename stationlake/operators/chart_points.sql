-- The rollup rows that each chart period shows.
SELECT *, bucket AS ts
FROM {{operators/rollups}}
JOIN (VALUES ('1d', 'hour', 1), ('7d', 'hour', 7), ('30d', 'day', 30), ('ytd', 'day', 365))
     periods(period, grain, days_back) USING (grain)
WHERE bucket >= TIMESTAMP '2024-03-12 20:00:00' - to_days(days_back)
