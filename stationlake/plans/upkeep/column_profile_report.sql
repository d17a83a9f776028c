WITH raw_text AS (
    SELECT load_seq AS row_rank, COLUMNS(*)::VARCHAR FROM weather_raw
), hourly_text AS (
    SELECT row_number() OVER (ORDER BY station_id, hour) AS row_rank, COLUMNS(*)::VARCHAR
    FROM stored_hourly
), cells AS (
    SELECT 'weather_raw' AS table_name, *
    FROM raw_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_rank)))
    UNION ALL
    SELECT 'stored_hourly', *
    FROM hourly_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_rank)))
), profiles AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type,
           count(nullif(cell, 'nan')) AS filled_rows,
           count(row_rank) - filled_rows AS missing_rows,
           arg_min(nullif(cell, 'nan'), row_rank) AS example
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('weather_raw', 'stored_hourly')
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (example),
       CASE WHEN data_type = 'double' THEN example::DOUBLE END AS example_number,
       CASE data_type WHEN 'double' THEN NULL WHEN 'timestamp_ntz' THEN example[:19]
                      ELSE example END AS example_text
FROM profiles
