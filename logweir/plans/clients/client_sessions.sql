WITH ordered AS (
    SELECT *, row_number() OVER w AS n, timestamp_ns::HUGEINT - lag(timestamp_ns) OVER w > 1800000000000 AS opens
    FROM $first_points WINDOW w AS (PARTITION BY ip ORDER BY timestamp_ns, topic, msg_partition, msg_offset)
)
SELECT ip, session_number, min(timestamp_ns) AS start_ns, max(timestamp_ns) AS end_ns, count(*) AS requests,
    count(DISTINCT topic) AS topics, count(*) FILTER (failed) AS server_errors,
    arg_min(path, n) AS entry_path, arg_max(path, n) AS exit_path
FROM (SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY n) AS session_number FROM ordered)
GROUP BY ALL
