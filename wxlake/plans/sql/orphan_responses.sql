-- Distinct landed objects whose trimmed code is not listed, whose run is not logged, or both.
WITH objects AS (
    SELECT DISTINCT object_key, zip_code, run_id FROM landed_responses
),
flagged AS (
    SELECT
        object_key, zip_code, run_id,
        trim(zip_code) NOT IN (SELECT trim(zip_code) FROM locations) AS no_location,
        run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM fetch_runs) AS no_run
    FROM objects
)
SELECT
    object_key, zip_code, run_id,
    CASE WHEN no_location AND no_run THEN 'both' WHEN no_location THEN 'location' ELSE 'run' END AS missing
FROM flagged
WHERE no_location OR no_run
