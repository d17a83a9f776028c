SELECT meta['state'] AS state, count(*) AS stations,
       round(avg(coalesce(temp, 0))::DECIMAL(28, 9), 1)::DOUBLE AS temp,
       round(avg(coalesce(humidity, 0))::DECIMAL(28, 9), 1)::DOUBLE AS humidity,
       round(avg(coalesce(wind_speed, 0))::DECIMAL(28, 9), 1)::DOUBLE AS wind_speed,
       round(sum(coalesce(precip, 0))::DECIMAL(28, 9), 2)::DOUBLE AS precip,
       arg_max_null(timestamp_local, polls.station_id) AS timestamp_local
FROM {{sources/current_polls}} polls
JOIN {{plans/dashboard/current_conditions}} conditions USING (response_id)
JOIN station_registry ON station_key = 'pws:' || polls.station_id
WHERE age = 1 AND meta['state'] IS NOT NULL
GROUP BY 1
