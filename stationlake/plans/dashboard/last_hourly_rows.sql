SELECT (row_number() OVER (ORDER BY local_time DESC, station_id))::INTEGER AS position, *
FROM {{operators/displayed_hours}}
QUALIFY position <= 100
