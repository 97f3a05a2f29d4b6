WITH lines AS (
    SELECT *,
        topic[:-6] || strftime(event_time + INTERVAL 9 HOUR, '_access_log_%Y%m%d.log') AS log_name,
        ip || ' - - [' || strftime(event_time + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S+09:00') || '] "'
            || method || ' ' || url || ' HTTP/1.1" ' || status || ' ' || byte_count AS line
    FROM $first_points WHERE topic IN ('user_avro', 'post_avro', 'mail_avro')
)
SELECT log_name,
    row_number() OVER (PARTITION BY log_name ORDER BY timestamp_ns, msg_partition, msg_offset) AS line_number,
    line
FROM lines WHERE NOT regexp_matches(line, '[\r\n]')
