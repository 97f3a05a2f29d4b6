SELECT DISTINCT topic, msg_partition, msg_offset, "timestamp" AS timestamp_text, timestamp_ns,
    strftime($event_time + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S+09:00') AS seoul_text
FROM $records WHERE fault IS NULL
