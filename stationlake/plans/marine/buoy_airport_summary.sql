WITH roster AS (
    SELECT if(station_key LIKE 'ndbc:%', 'BUOY', 'METAR') AS source,
           substr(station_key, 6) AS station_id
    FROM station_registry
    WHERE station_key LIKE 'ndbc:%' OR station_key LIKE 'icao:%'
), observations AS (
    SELECT *, temp_c * 9 / 5 + 32 AS temp, wind_mps * 2.236936 AS wind,
           strftime(time_utc AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS time_text,
           100 * exp(17.625 * dewpoint_c / (243.04 + dewpoint_c)
                     - 17.625 * temp_c / (243.04 + temp_c)) AS humidity
    FROM {{plans/marine/recent_si_observations}}
)
SELECT source, station_id, 6 AS period_hours, count(row_id) AS count,
       min(time_text) AS time_start_utc, max(time_text) AS time_end_utc,
       avg(temp) AS temp_avg, min(temp) AS temp_low, max(temp) AS temp_high,
       avg(if(humidity > 100, 100, humidity)) AS humidity_avg,
       avg(dewpoint_c * 9 / 5 + 32) AS dew_point_avg,
       avg(wind) AS wind_speed_avg, min(wind) AS wind_speed_low, max(wind) AS wind_speed_high,
       max(gust_mps * 2.236936) AS wind_gust_max, avg(pressure_hpa / 33.8639) AS pressure_avg,
       avg(sea_temp_c * 9 / 5 + 32) AS sea_temp_avg, 'us' AS units
FROM roster LEFT JOIN observations USING (source, station_id)
GROUP BY source, station_id
