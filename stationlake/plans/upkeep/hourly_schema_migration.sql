SELECT * REPLACE (coalesce(local_time, hour) AS local_time) FROM {{sources/stored_hours}}
