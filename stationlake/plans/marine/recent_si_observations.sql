SELECT * FROM {{sources/metric_observations}}
WHERE source <> 'PWS' AND station_id IS NOT NULL
  AND time_utc >= TIMESTAMPTZ '2024-03-12 14:00:00+00'
