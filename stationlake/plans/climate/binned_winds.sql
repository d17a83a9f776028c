SELECT station_id, local_time, avg_wnd_spd,
       CASE WHEN avg_wnd_spd = 0 THEN -1
            ELSE (floor(fmod(avg_wnd_dir, 360) / 10) * 10)::INTEGER END AS sector
FROM {{sources/raw_readings}}
WHERE station_id IS NOT NULL AND avg_wnd_spd BETWEEN 0 AND 200
