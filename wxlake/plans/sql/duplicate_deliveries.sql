-- Object keys delivered more than once, and whether every delivery is identical.
SELECT
    object_key,
    count(*) AS n_deliveries,
    count(DISTINCT (run_id, zip_code, country_code, fetched_at, landed_at, http_status, body)) = 1 AS identical
FROM landed_responses
GROUP BY object_key
HAVING count(*) > 1
