SELECT topic, msg_partition, msg_offset, measurement, point_time,
    ip, timestamp_ns, method, url, http_version, status, byte_count,
    count(*) OVER w AS copies, max(point_time) OVER w AS last_point_time
FROM access_points
WINDOW w AS (PARTITION BY topic, msg_partition, msg_offset)
QUALIFY row_number() OVER (w ORDER BY point_time) = 1
