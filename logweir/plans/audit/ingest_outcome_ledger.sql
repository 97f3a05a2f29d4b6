WITH deliveries AS (
    SELECT 'raw' AS stage, topic, msg_partition, msg_offset, msg_time, outcome FROM $raw_lines
    UNION ALL
    SELECT 'encoded', topic, msg_partition, msg_offset, msg_time, outcome FROM $records
)
SELECT stage, topic, date_trunc('hour', make_timestamp(epoch_us(msg_time))) AS hour_start,
    sum(n)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (outcome IN ('unparsed', 'avro')) AS unreadable,
    count(*) FILTER (outcome = 'timestamp') AS bad_timestamp,
    count(*) FILTER (outcome = 'byte') AS bad_byte,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome <> 'accepted') / count(*) AS reject_share
FROM (SELECT *, count(*) AS n FROM deliveries GROUP BY ALL)
GROUP BY ALL
