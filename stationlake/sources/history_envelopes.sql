-- Each history response with its body as JSON, null unless it is valid and has status 200.
SELECT *,
       CASE WHEN json_type(document, '$.observations') = 'ARRAY'
            THEN json_extract(document, '$.observations[*]') ELSE [] END AS elements
FROM (
    SELECT * EXCLUDE (body), CASE WHEN status = 200 AND json_valid(body) THEN body END AS document
    FROM history_responses
)
