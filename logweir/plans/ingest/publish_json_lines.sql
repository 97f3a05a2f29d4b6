WITH lines AS (
    SELECT *, ip || ' - - [' || strftime(utc_time, '%Y-%m-%dT%H:%M:%S.%fZ') || '] "'
        || method || ' ' || url || ' HTTP/1.1" ' || status || ' ' || byte_count || chr(10) AS line
    FROM $complete_requests
)
SELECT request_id, service AS topic,
    '{"log": "' || array_to_string(list_transform(regexp_extract_all(line, '(?s).'), lambda c: CASE
        WHEN c IN ('"', '\') THEN '\' || c
        WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
        WHEN unicode(c) BETWEEN 32 AND 126 THEN c
        WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
        ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024)
    END), '') || '"}' AS envelope
FROM lines
