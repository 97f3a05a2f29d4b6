WITH counted AS (
    SELECT *, event_time::DATE AS event_date, status IN ('403', '404') AS is_refused,
        count(*) OVER (PARTITION BY ip, event_date) AS requests,
        count(*) OVER (PARTITION BY ip, event_date, path, is_refused) AS n
    FROM $first_points
)
SELECT ip, event_date, requests, count(*) AS refused, count(DISTINCT path) AS refused_paths,
    count(DISTINCT topic) AS topics, min(timestamp_ns) AS first_ns, max(timestamp_ns) AS last_ns,
    first(path ORDER BY n DESC, path) AS top_path
FROM counted WHERE is_refused GROUP BY ALL HAVING refused_paths >= 8 AND 2 * refused >= requests
