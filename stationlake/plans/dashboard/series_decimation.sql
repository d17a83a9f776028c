WITH points AS (
    SELECT station_id, epoch, arg_min(avg_wnd_spd, load_seq) AS avg_wnd_spd
    FROM {{sources/raw_readings}}
    WHERE station_id IS NOT NULL AND epoch IS NOT NULL AND avg_wnd_spd IS NOT NULL
    GROUP BY station_id, epoch
), bucketed AS (
    SELECT station_id, epoch,
           ((100 * (epoch - min(epoch) OVER series))
               // (max(epoch) OVER series - min(epoch) OVER series + 1))::INTEGER AS bucket,
           avg_wnd_spd
    FROM points
    WINDOW series AS (PARTITION BY station_id)
)
FROM bucketed
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY station_id, bucket ORDER BY epoch),
    row_number() OVER (PARTITION BY station_id, bucket ORDER BY epoch DESC),
    row_number() OVER (PARTITION BY station_id, bucket ORDER BY avg_wnd_spd, epoch),
    row_number() OVER (PARTITION BY station_id, bucket ORDER BY avg_wnd_spd DESC, epoch)
)
