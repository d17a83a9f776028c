SELECT station_id, seen AS last_seen_utc, seen + INTERVAL 4 HOUR AS alert_utc,
       lead(seen) OVER (PARTITION BY station_id ORDER BY seen) AS recovered_utc
FROM (SELECT DISTINCT station_id, to_timestamp(epoch) AS seen FROM weather_raw)
WHERE station_id IS NOT NULL AND seen <= TIMESTAMPTZ '2024-03-12 20:00:00+00'
QUALIFY coalesce(recovered_utc, TIMESTAMPTZ '2024-03-12 20:00:00+00') > alert_utc
