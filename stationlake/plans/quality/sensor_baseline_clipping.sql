WITH RECURSIVE passes(station_id, month_start, readings, pass, temps, centre, spread) AS (
    SELECT station_id, date_trunc('month', local_time)::DATE, count(*), 0,
           list(avg_temp), avg(avg_temp), stddev_pop(avg_temp)
    FROM {{sources/keyed_readings}}
    WHERE isfinite(avg_temp)
    GROUP BY 1, 2
    UNION ALL
    SELECT station_id, month_start, readings, pass + 1, kept, list_avg(kept), list_stddev_pop(kept)
    FROM (SELECT *, [t FOR t IN temps IF abs(t - centre) <= 3 * spread + 1e-6] AS kept FROM passes)
    WHERE len(kept) < len(temps)
)
SELECT station_id, month_start, readings, len(temps) AS kept, pass AS rounds,
       centre AS temp_mean, spread AS temp_std,
       list_min(temps) AS temp_low, list_max(temps) AS temp_high
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY station_id, month_start)
