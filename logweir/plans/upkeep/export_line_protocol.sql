WITH escaped AS (
    SELECT * EXCLUDE (http_version, ip, method, status, url),
        regexp_replace(COLUMNS('^(http_version|ip|method|status|url)$'), '([\\"])', '\\\1', 'g') AS "\1"
    FROM access_points
)
SELECT topic, msg_partition, msg_offset,
    regexp_replace(measurement, '([, ])', '\\\1', 'g') || ' byte=' || byte_count
        || 'i,http_version="' || http_version || '",ip="' || ip || '",method="' || method
        || '",status="' || status || '",timestamp=' || timestamp_ns || 'i,url="' || url || '" '
        || epoch_us(point_time)::HUGEINT * 1000 AS line
FROM escaped
