-- Each poll of the current endpoint with its first observation, null unless that is an object.
SELECT response_id, station_id, fetched_at, e, json_extract(e, '$.imperial') AS i,
       row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, response_id DESC) AS age
FROM (
    SELECT *, CASE WHEN json_type(first_element) = 'OBJECT' THEN first_element END AS e
    FROM (
        SELECT *,
               json_extract(
                   CASE WHEN status = 200 AND json_valid(body) THEN body END, '$.observations[0]'
               ) AS first_element
        FROM live_responses
        WHERE endpoint = 'current'
    )
)
