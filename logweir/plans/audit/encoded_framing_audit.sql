SELECT topic,
    coalesce(fault, CASE WHEN unread > 0 THEN 'trailing' WHEN padded THEN 'padded' ELSE 'clean' END) AS framing,
    count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    coalesce(sum(unread) FILTER (fault IS NULL), 0)::BIGINT AS ignored_bytes,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT DISTINCT * FROM $records) GROUP BY ALL
