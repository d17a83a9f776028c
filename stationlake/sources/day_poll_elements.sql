-- The elements of the readable polls of the day endpoint that have a valid local time.
SELECT *, json_extract(e, '$.imperial') AS i,
       try_strptime(e->>'obsTimeLocal', '%Y-%m-%d %H:%M:%S') AS local_time
FROM (
    SELECT response_id, alias, generate_subscripts(elements, 1) AS position, unnest(elements) AS e
    FROM (
        SELECT response_id, alias,
               json_extract(CASE WHEN json_valid(body) THEN body END, '$.observations[*]')
                   AS elements
        FROM live_responses
        WHERE endpoint = 'day' AND status = 200
    )
)
WHERE local_time IS NOT NULL
