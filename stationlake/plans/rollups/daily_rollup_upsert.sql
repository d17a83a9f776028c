SELECT station_id, bucket::DATE AS date, bucket AS local_time, bucket::DATE AS day,
       * EXCLUDE (grain, station_id, bucket, readings)
FROM {{operators/rollups}}
WHERE grain = 'day'
