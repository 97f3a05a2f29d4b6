WITH grid AS (
    SELECT topic, point_date + to_minutes(m) AS minute_start
    FROM (SELECT DISTINCT topic FROM access_points), (SELECT DISTINCT point_date FROM $points), range(1440) r(m)
),
minutes AS (
    SELECT topic, minute_start, count(point_time) AS requests, count(*) FILTER (failed) AS server_errors,
        coalesce(sum(byte_count), 0)::DECIMAL(38, 0) AS total_bytes
    FROM grid
    LEFT JOIN (SELECT *, date_trunc('minute', stored_at) AS minute_start FROM $points) USING (topic, minute_start)
    GROUP BY ALL
)
SELECT *, server_errors / nullif(requests, 0) AS error_share,
    sum(requests) OVER (PARTITION BY topic ORDER BY minute_start RANGE INTERVAL 14 MINUTE PRECEDING)::BIGINT
        AS requests_15m
FROM minutes
