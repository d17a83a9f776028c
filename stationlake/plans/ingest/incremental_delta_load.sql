WITH marks AS (
    SELECT station_id, max(epoch) AS mark
    FROM weather_raw
    WHERE station_id IS NOT NULL AND epoch IS NOT NULL
    GROUP BY station_id
), offered AS (
    SELECT station_id, epoch, stored
    FROM {{sources/history_observations}}
    LEFT JOIN (SELECT DISTINCT station_id, epoch, true AS stored FROM weather_raw)
        USING (station_id, epoch)
    WHERE station_id IS NOT NULL AND epoch IS NOT NULL
), judged AS (
    SELECT *, CASE WHEN mark IS NULL OR epoch >= mark - 900 THEN epoch END AS delta
    FROM marks FULL JOIN offered USING (station_id)
)
SELECT station_id, mark AS mark_before, count(delta) AS delta_rows,
       count(DISTINCT delta) FILTER (stored IS NULL) AS inserted_rows,
       greatest(mark, max(delta)) AS mark_after
FROM judged
GROUP BY station_id, mark
