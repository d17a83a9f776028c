SELECT polls.station_id, expired, expired AND stored.local_time IS NOT NULL AS fallback,
       if(expired, stored.local_time, try_strptime(timestamp_local, '%Y-%m-%d %H:%M:%S'))
           AS local_time,
       if(expired, avg_temp, temp) AS temp,
       if(expired, avg_humidity, humidity) AS humidity,
       if(expired, avg_wnd_spd, wind_speed) AS wind_speed,
       if(expired, precip_rate, precip) AS precip
FROM {{sources/current_polls}} polls
JOIN {{plans/dashboard/current_conditions}} conditions USING (response_id)
LEFT JOIN {{plans/upkeep/latest_observation}} stored
    ON stored.station_id = polls.station_id AND stored.local_time IS NOT NULL
WHERE age = 1
