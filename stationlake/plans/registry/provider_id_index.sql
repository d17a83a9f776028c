SELECT provider, code, min(station_key) AS station_key, count(*) AS claimants
FROM {{plans/registry/id_claims}}
GROUP BY provider, code
