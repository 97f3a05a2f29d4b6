SELECT topic, msg_partition, msg_offset, fault IS NULL AS decoded,
    ip, "timestamp", method, url, http_version, status, byte
FROM $records
