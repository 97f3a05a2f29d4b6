WITH requests AS (SELECT *, $event_time AS t FROM $raw_lines WHERE outcome = 'accepted'),
paused AS (
    SELECT *, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY topic, ip ORDER BY t)) > 1800000000 AS opens
    FROM requests
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic, ip ORDER BY t) AS n FROM paused)
SELECT topic, ip, min(t) AS session_start, max(t) AS session_end, count(*) AS requests,
    count(*) FILTER ($server_error) AS server_errors, sum(byte_count)::DECIMAL(38, 0) AS total_bytes
FROM numbered GROUP BY topic, ip, n
