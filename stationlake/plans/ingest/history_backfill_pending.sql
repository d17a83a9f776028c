WITH chunks AS (
    SELECT substr(station_key, 5) AS station_id,
           DATE '2023-03-13' + unnest(range(0, 365, 31))::INTEGER AS chunk_start
    FROM station_registry
    WHERE station_key LIKE 'pws:%'
), planned AS (
    SELECT *, least(chunk_start + 30, DATE '2024-03-12') AS chunk_end,
           station_id || strftime(chunk_start, '_%Y%m%d') || strftime(chunk_end, '_%Y%m%d.json')
               AS file_name
    FROM chunks
)
SELECT p.station_id, chunk_start, chunk_end, p.file_name, count(response_id) AS attempts
FROM planned p
LEFT JOIN {{sources/history_envelopes}} r ON r.file_name = p.file_name
GROUP BY ALL
HAVING coalesce(max(len(elements)), 0) = 0
