SELECT polls.station_id, count(*) AS polls,
       coalesce(min(age) FILTER (NOT expired) - 1, count(*)) AS failed_since,
       max(fetched_at) FILTER (NOT expired) AS last_good_at,
       arg_min_null(temp, age) FILTER (NOT expired) AS temp,
       arg_min_null(humidity, age) FILTER (NOT expired) AS humidity,
       arg_min_null(wind_speed, age) FILTER (NOT expired) AS wind_speed,
       arg_min_null(precip, age) FILTER (NOT expired) AS precip
FROM {{sources/current_polls}} polls
JOIN {{plans/dashboard/current_conditions}} conditions USING (response_id)
GROUP BY polls.station_id
