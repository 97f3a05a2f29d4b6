WITH requests AS (SELECT * FROM $raw_lines WHERE outcome = 'accepted')
SELECT f.topic, f.msg_partition, f.msg_offset, f.ip, f.timestamp_ns AS failed_ns,
    r.timestamp_ns AS retry_ns, r.status AS retry_status
FROM (SELECT * FROM requests WHERE $server_error) f
LEFT JOIN requests r
    ON r.topic = f.topic AND r.ip = f.ip AND r.method = f.method AND r.url = f.url
    AND r.timestamp_ns > f.timestamp_ns AND r.timestamp_ns::HUGEINT <= f.timestamp_ns::HUGEINT + 60000000000
QUALIFY row_number() OVER (
    PARTITION BY f.topic, f.msg_partition, f.msg_offset
    ORDER BY r.timestamp_ns, r.msg_partition, r.msg_offset
) = 1
