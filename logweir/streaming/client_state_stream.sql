SELECT ip, count(*) OVER w AS requests, count(*) FILTER ($server_error) OVER w AS server_errors,
    min(timestamp_ns) OVER w AS first_ns, timestamp_ns AS last_ns,
    topic AS last_topic, url AS last_url, status AS last_status
FROM (SELECT DISTINCT * FROM $records WHERE outcome = 'accepted')
WINDOW w AS (PARTITION BY ip)
QUALIFY row_number() OVER (
    PARTITION BY ip ORDER BY timestamp_ns DESC, topic DESC, msg_partition DESC, msg_offset DESC
) = 1
