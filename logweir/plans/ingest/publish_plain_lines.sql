SELECT request_id, service AS topic,
    ip || ' - - [' || strftime(utc_time + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S+09:00') || '] "'
        || method || ' ' || url || ' HTTP/1.1" ' || status || ' ' || byte_count || chr(10) AS line
FROM $complete_requests
