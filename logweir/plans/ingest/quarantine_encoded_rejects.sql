SELECT topic, msg_partition, msg_offset, msg_time, outcome AS reason,
    CASE outcome WHEN 'timestamp' THEN "timestamp" WHEN 'byte' THEN byte END AS bad_text,
    hex(msg_value) AS value_hex, count(*) AS deliveries
FROM $records WHERE outcome <> 'accepted' GROUP BY ALL
