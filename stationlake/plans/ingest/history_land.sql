WITH judged AS (
    SELECT *,
           response_id = min(response_id) FILTER (len(elements) > 0)
               OVER (PARTITION BY alias, file_name) AS saved
    FROM {{sources/history_envelopes}}
)
SELECT response_id,
       CASE WHEN saved THEN 'saved'
            WHEN len(elements) > 0 THEN 'skipped'
            WHEN json_type(document) = 'OBJECT'
                 AND coalesce(json_type(document, '$.observations'), 'NULL') IN ('NULL', 'ARRAY')
            THEN 'empty'
            WHEN status = 204 THEN 'no_content'
            WHEN status = 401 THEN 'unauthorized'
            WHEN status = 403 THEN 'forbidden'
            ELSE 'error' END AS outcome,
       CASE WHEN saved THEN alias || '/' || file_name END AS file_path,
       CASE WHEN saved THEN len(elements)::INTEGER END AS observation_count
FROM judged
