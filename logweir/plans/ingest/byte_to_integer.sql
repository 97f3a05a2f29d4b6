SELECT DISTINCT topic, msg_partition, msg_offset, byte AS byte_text, byte_count,
    CASE
        WHEN NOT regexp_full_match(byte, '[+-]?[0-9]+') THEN 'syntax'
        WHEN byte_count IS NULL THEN 'range'
    END AS problem
FROM $records WHERE fault IS NULL
