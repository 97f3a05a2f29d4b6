-- The seven fields of the column `text`, all empty if it is no access-log line.
regexp_extract(
    text,
    replace(replace(replace(
        '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})\s+-\s+-\s+\[([^\]]+)\]\s+"(\w+)\s+(https?://[^/]+/[^ ]*?)\s+HTTP/(\d\.\d)"\s+(\d+)\s+(\d+)\n?$',
        '\d', '\p{Nd}'), '\w', '[\p{L}\p{N}_]'), '\s', '[\p{Z}\t-\r\x1c-\x1f\x85]'),
    ['ip', 'timestamp', 'method', 'url', 'http_version', 'status', 'byte']
)
