-- Any offset of a send may be stored; within one batch it is the lowest.
SELECT topic, msg_partition, msg_offset, msg_time,
    ip, timestamp_ns, method, url, http_version, status, byte_count
FROM $records
WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_time, msg_value ORDER BY msg_offset) = 1
