-- Without point_time, which is the time of the run.
SELECT topic || '_avro' AS topic, 'access-log-data' AS measurement,
    ip, timestamp_ns, method, url, http_version, status, byte_count
FROM $raw_lines r
WHERE r.topic IN ('user', 'post', 'mail') AND outcome = 'accepted'
