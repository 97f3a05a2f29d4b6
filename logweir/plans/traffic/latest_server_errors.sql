SELECT topic,
    row_number() OVER (PARTITION BY topic ORDER BY stored_at DESC, msg_partition DESC, msg_offset DESC)::INT
        AS place,
    msg_partition, msg_offset, stored_at AS point_time,
    strftime(stored_at + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S+09:00') AS seoul_time, ip, method, url, status
FROM (SELECT DISTINCT * FROM $points WHERE failed) QUALIFY place <= 100
