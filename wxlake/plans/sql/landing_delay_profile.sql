-- Per UTC fetch date: objects, late objects (over an hour), greatest delay, and objects that some
-- later-fetched object overtook (strictly greater fetch time, strictly smaller landing time).
WITH objects AS (
    SELECT DISTINCT object_key, fetched_at, landed_at FROM landed_responses
),
per_instant AS (
    SELECT fetched_at, min(landed_at) AS min_landed FROM objects GROUP BY fetched_at
),
later AS (
    SELECT fetched_at,
           min(min_landed) OVER (ORDER BY fetched_at DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS later_min
    FROM per_instant
)
SELECT
    CAST(timezone('UTC', o.fetched_at) AS DATE) AS fetch_date,
    count(*) AS n_objects,
    count(*) FILTER (WHERE (epoch_us(o.landed_at) - epoch_us(o.fetched_at)) / 1e6 > 3600) AS n_late,
    max((epoch_us(o.landed_at) - epoch_us(o.fetched_at)) / 1e6) AS max_delay_seconds,
    count(*) FILTER (WHERE o.landed_at > l.later_min) AS n_out_of_order
FROM objects o JOIN later l USING (fetched_at)
GROUP BY 1
