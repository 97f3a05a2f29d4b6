-- Without point_time, which is the time of the run.
SELECT topic, msg_partition, msg_offset, 'access-log-data' AS measurement,
    ip, timestamp_ns, method, url, http_version, status, byte_count
FROM $records
WHERE topic IN ('user_avro', 'post_avro', 'mail_avro') AND outcome = 'accepted'
