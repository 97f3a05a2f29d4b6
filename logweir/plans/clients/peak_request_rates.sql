WITH loads AS (
    SELECT ip, timestamp_ns,
        count(*) OVER (PARTITION BY ip ORDER BY timestamp_ns::HUGEINT RANGE 59999999999 PRECEDING) AS n
    FROM $first_points
)
SELECT ip, count(*) AS requests, max(n) AS peak_load,
    first(timestamp_ns ORDER BY n DESC, timestamp_ns) AS peak_ns, count(*) FILTER (n > 20) AS over_limit
FROM loads GROUP BY ip
