SELECT station_key, kind IS NOT NULL AS registered, coalesce(record_count, 0) AS record_count,
       last_obs_utc,
       trunc(epoch(TIMESTAMPTZ '2024-03-12 20:00:00+00') - epoch(last_obs_utc))::BIGINT
           AS age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'silent' WHEN age_seconds > 14400 THEN 'stale'
            ELSE 'fresh' END AS status
FROM station_registry FULL JOIN {{sources/station_activity}} USING (station_key)
WHERE regexp_matches(station_key, '^(pws|ndbc|icao):')
