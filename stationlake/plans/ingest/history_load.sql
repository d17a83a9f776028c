SELECT * EXCLUDE (response_id, position)
FROM {{sources/first_history_observations}} offered
ANTI JOIN weather_raw USING (station_id, local_time)
