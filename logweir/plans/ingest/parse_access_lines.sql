SELECT topic, msg_partition, msg_offset, ip, "timestamp", method, url, http_version, status, byte
FROM $raw_lines
