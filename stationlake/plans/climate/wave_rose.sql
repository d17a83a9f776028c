SELECT station_id, (floor(fmod(mwd, 360) / 10) * 10)::INTEGER AS sector, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share,
       median(wvht) AS median_height, max(wvht) AS max_height
FROM {{sources/buoy_last_deliveries}}
WHERE feed = 'stdmet' AND mwd IS NOT NULL AND wvht IS NOT NULL
GROUP BY 1, 2
