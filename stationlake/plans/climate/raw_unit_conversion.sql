SELECT load_seq, station_id, local_time,
       (avg_temp - 32) * 5 / 9 AS temp_c, (avg_dewpt - 32) * 5 / 9 AS dewpoint_c,
       avg_wnd_spd / 2.236936 AS wind_mps, avg_wnd_gust / 2.236936 AS gust_mps,
       avg_wnd_spd / 1.15078 AS wind_kt, avg_wnd_gust / 1.15078 AS gust_kt,
       pressure_max * 33.8639 AS pressure_max_hpa, pressure_min * 33.8639 AS pressure_min_hpa
FROM {{sources/raw_readings}}
