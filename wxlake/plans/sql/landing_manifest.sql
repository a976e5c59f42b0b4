-- Manifest of distinct landing objects: run and code from the key, UTF-8 size, landing time, total count.
WITH objects AS (
    SELECT DISTINCT object_key, body, landed_at FROM landed_responses WHERE object_key LIKE '%.json'
)
SELECT
    object_key,
    CASE WHEN regexp_extract(object_key, 'run_id=([^/]*)/', 1) = 'adhoc' THEN NULL
         ELSE TRY_CAST(regexp_extract(object_key, 'run_id=([^/]*)/', 1) AS BIGINT) END AS run_id,
    regexp_extract(object_key, 'zip_code=([^/]*)/', 1) AS zip_code,
    CAST(strlen(body) AS BIGINT) AS size_bytes,
    landed_at,
    count(*) OVER () AS n_files
FROM objects
