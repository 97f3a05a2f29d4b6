SELECT topic, msg_partition, msg_offset, msg_time, first(msg_offset) OVER w AS original_offset,
    row_number() OVER w AS copy_number
FROM raw_messages WHERE msg_value IS NOT NULL
WINDOW w AS (PARTITION BY topic, msg_partition, msg_time, msg_value ORDER BY msg_offset)
QUALIFY copy_number > 1
