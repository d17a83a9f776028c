SELECT station_id, hour(local_time)::INTEGER AS hour_of_day, sector, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id, hour_of_day) AS share,
       median(avg_wnd_spd) AS median_speed
FROM {{plans/climate/binned_winds}}
WHERE local_time IS NOT NULL AND sector IS NOT NULL
GROUP BY 1, 2, 3
