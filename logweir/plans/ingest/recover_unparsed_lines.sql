WITH opened AS (
    SELECT topic, msg_partition, msg_offset, text, $envelope_log AS content
    FROM $raw_lines WHERE outcome = 'unparsed'
),
fields AS (
    SELECT *, unnest(regexp_extract(
        trim(coalesce(content, text), ' ' || chr(9) || chr(10) || chr(13) || chr(65279)),
        replace(replace(replace(
            '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})\s+-\s+-\s+\[([^\]]+)\]\s+"(\w+)\s+((?:https?://[^/]+)?/[^ ]*?)\s+HTTP/(\d\.\d)"\s+(\d+)\s+(\d+)$',
            '\d', '\p{Nd}'), '\w', '[\p{L}\p{N}_]'), '\s', '[\p{Z}\t-\r\x1c-\x1f\x85]'),
        ['ip', 'timestamp', 'method', 'url', 'http_version', 'status', 'byte']
    ))
    FROM opened
),
typed AS (SELECT *, $timestamp_ns AS timestamp_ns, $byte_count AS byte_count FROM fields)
SELECT topic, msg_partition, msg_offset, content IS NOT NULL AS was_wrapped,
    ip, timestamp_ns, method, url, http_version, status, byte_count
FROM typed WHERE $outcome = 'accepted'
