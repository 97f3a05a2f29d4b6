-- Consecutive requests of one address, at most 30 minutes apart.
SELECT ip, lag(topic) OVER w AS from_topic, lag(path) OVER w AS from_path,
    lag(route) OVER w AS from_route, topic AS to_topic, path AS to_path, route AS to_route
FROM $first_points
WINDOW w AS (PARTITION BY ip ORDER BY timestamp_ns, topic, msg_partition, msg_offset)
QUALIFY timestamp_ns::HUGEINT - lag(timestamp_ns) OVER w <= 1800000000000
