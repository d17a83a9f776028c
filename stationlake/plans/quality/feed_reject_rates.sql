WITH bodies AS (
    SELECT feed, response_id AS id, CASE WHEN json_valid(body) THEN body END AS document
    FROM (
        SELECT 'history' AS feed, response_id, status, body FROM history_responses
        UNION ALL
        SELECT 'live', response_id, status, body FROM live_responses
    )
    WHERE status = 200
), lines AS (
    SELECT file_id, len(regexp_extract_all(ltrim(texts[1], '#'), '\S+')) AS width,
           generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line
    FROM (SELECT file_id, string_split(content, chr(10)) AS texts FROM buoy_files)
), records AS (
    SELECT feed, id, 'unreadable_file' AS outcome FROM bodies WHERE document IS NULL
    UNION ALL
    SELECT feed, id,
           CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
                WHEN (e->>'stationID') IS NULL THEN 'no_station'
                WHEN try_strptime(e->>'obsTimeLocal', '%Y-%m-%d %H:%M:%S') IS NULL
                THEN 'no_valid_time'
                ELSE 'accepted' END
    FROM (SELECT feed, id, unnest(json_extract(document, '$.observations[*]')) AS e FROM bodies)
    UNION ALL
    SELECT 'buoy', file_id,
           CASE WHEN len(regexp_extract_all(line, '\S+')) <> width THEN 'wrong_field_count'
                WHEN time_utc IS NULL THEN 'no_valid_time'
                ELSE 'accepted' END
    FROM lines LEFT JOIN {{plans/marine/buoy_text_load}} USING (file_id, line_no)
    WHERE line_no > 1 AND trim(line) <> '' AND line NOT LIKE '#%'
    UNION ALL
    SELECT 'airport', report_id,
           CASE WHEN NOT json_valid(payload) THEN 'unreadable_payload'
                WHEN station_id IS NULL THEN 'no_station'
                WHEN time_utc IS NULL THEN 'no_valid_time'
                ELSE 'accepted' END
    FROM airport_reports JOIN {{sources/airport_observations}} USING (report_id)
)
SELECT feed, outcome, count(*) AS records, min(id) AS example_id,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM records
GROUP BY feed, outcome
