WITH stations AS (
    SELECT station_id, count(*) AS readings, count(*) FILTER (sector = -1) AS calm,
           count(*) FILTER (sector IS NULL) AS no_direction,
           count(*) FILTER (sector >= 0) AS binned,
           histogram(sector) AS by_sector
    FROM {{plans/climate/binned_winds}}
    GROUP BY station_id
), roses AS (
    SELECT *, [coalesce(by_sector[s::INTEGER], 0)::BIGINT FOR s IN range(0, 360, 10)] AS counts
    FROM stations
)
SELECT station_id, readings, calm, no_direction, binned,
       CASE WHEN binned > 0 THEN (list_position(counts, list_max(counts)) - 1) * 10 END
           AS top_sector,
       list_max(counts) AS top_count, list_sort(counts)[33] AS p90_count,
       calm > readings / 2 AS excessive_calm, top_count > 3 * p90_count AS anomalous_sector
FROM roses
