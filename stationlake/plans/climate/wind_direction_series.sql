WITH hourly AS (
    SELECT station_id, date_trunc('hour', local_time) AS hour,
           avg(avg_wnd_spd) AS wind_speed_avg, max(avg_wnd_gust) AS wind_gust_max,
           avg(sin(radians(avg_wnd_dir))) FILTER (avg_wnd_spd > 0) AS east,
           avg(cos(radians(avg_wnd_dir))) FILTER (avg_wnd_spd > 0) AS north
    FROM {{sources/keyed_readings}}
    GROUP BY 1, 2
)
SELECT * EXCLUDE (east, north),
       CASE WHEN sqrt(east * east + north * north) >= 1e-6
            THEN floor(degrees(atan2(east, north)) + 360.5 + 1e-6)::INTEGER % 360
       END AS wind_dir_deg,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind_dir_deg / 45)::INTEGER + 1]
           AS cardinal
FROM hourly
