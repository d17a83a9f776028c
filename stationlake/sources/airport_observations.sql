-- Every airport report in metric units; what cannot be read is null.
WITH documents AS (
    SELECT report_id, CASE WHEN json_valid(payload) THEN payload END AS d,
           ['null', '""', '0', '0.0', '-0.0'] AS placeholders
    FROM airport_reports
), chosen AS (
    SELECT report_id, d,
           list_transform(
               [
                   json_extract(d, ['icaoId', 'station', 'siteId']),
                   json_extract(d, ['obsTime', 'dateTime', 'valid']),
                   json_extract(d, ['windSpeedKt', 'windSpeed']),
                   json_extract(d, ['windGustKt', 'windGust']),
                   json_extract(d, ['altimInHg', 'altimeter'])
               ],
               lambda given: json_extract_string(
                   list_filter(
                       given,
                       lambda v, n: n = len(given) OR NOT list_contains(placeholders, v::VARCHAR)
                   )[1],
                   '$'
               )
           ) AS texts
    FROM documents
)
SELECT report_id, nullif(upper(texts[1]), '') AS station_id,
       CASE WHEN regexp_full_match(texts[2], '\d{1,11}') THEN to_timestamp(texts[2]::BIGINT)
            WHEN regexp_matches(texts[2], '^\d{4}-\d\d-\d\d[T ][\d:.]+[Z+-]')
            THEN TRY_CAST(texts[2] AS TIMESTAMPTZ)
            WHEN regexp_matches(texts[2], '^\d{4}-\d\d-\d\d[T ][\d:.]+$')
            THEN TRY_CAST(texts[2] AS TIMESTAMP) AT TIME ZONE 'UTC'
       END AS time_utc,
       TRY_CAST(d->>'tempC' AS DOUBLE) AS temp_c,
       TRY_CAST(d->>'dewpointC' AS DOUBLE) AS dewpoint_c,
       TRY_CAST(texts[3] AS DOUBLE) * 0.514444 AS wind_mps,
       TRY_CAST(texts[4] AS DOUBLE) * 0.514444 AS gust_mps,
       TRY_CAST(texts[5] AS DOUBLE) * 33.8639 AS pressure_hpa
FROM chosen
