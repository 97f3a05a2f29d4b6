SELECT topic, msg_partition, msg_offset, outcome,
    unnest(CASE WHEN outcome = 'accepted' THEN
        struct_pack(ip, timestamp_ns, method, url, http_version, status, byte_count)
    END)
FROM $raw_lines
