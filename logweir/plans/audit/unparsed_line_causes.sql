WITH parts AS (
    -- Each part is optional once those before it matched; a group is empty from the first fault on.
    SELECT *, regexp_extract(
        text,
        replace(replace(replace(
            '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(\s+-\s+-(\s+\[[^\]]+\](\s+"\w+(\s+https?://[^/]+/[^ ]*?\s+HTTP/)?)?)?)?)?',
            '\d', '\p{Nd}'), '\w', '[\p{L}\p{N}_]'), '\s', '[\p{Z}\t-\r\x1c-\x1f\x85]'),
        ['ip', 'dashes', 'timestamp', 'method', 'url']
    ) AS p,
    list_transform(['', '\s+\d+', '\s+\d+\s+\d+'], lambda tail: regexp_matches(
        text,
        replace(replace(replace(
            '^[^\]]+\]\s+"\w+\s+https?://[^/]+/[^ ]*?\s+HTTP/\d\.\d"' || tail,
            '\d', '\p{Nd}'), '\w', '[^\p{Z}\t-\r\x1c-\x1f\x85]'), '\s', '[\p{Z}\t-\r\x1c-\x1f\x85]')
    )) AS ends
    FROM $raw_lines WHERE outcome = 'unparsed'
)
SELECT topic,
    CASE
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN $envelope_log IS NOT NULL THEN 'envelope'
        WHEN p.ip = '' THEN 'ip'
        WHEN p.dashes = '' THEN 'dashes'
        WHEN p.timestamp = '' THEN 'timestamp'
        WHEN p.method = '' THEN 'method'
        WHEN p.url = '' THEN 'url'
        WHEN NOT ends[1] THEN 'http_version'
        WHEN NOT ends[2] THEN 'status'
        WHEN NOT ends[3] THEN 'byte'
        ELSE 'line_end'
    END AS cause,
    count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    min(msg_partition) AS example_partition,
    first(msg_offset ORDER BY msg_partition, msg_offset) AS example_offset
FROM parts GROUP BY 1, 2
