-- Bytes are searched as hex text with a blank after each; 3x are digits and 2E is the dot.
WITH listed AS (
    SELECT DISTINCT ip, regexp_replace(hex(ip), '..', '\0 ', 'g') AS spelled FROM address_labels
    WHERE NOT is_bot AND regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
),
items AS MATERIALIZED (
    SELECT *, row_number() OVER () AS item FROM (
        SELECT 'raw_messages' AS source_table, topic AS location,
            regexp_replace(hex(msg_value), '..', '\0 ', 'g') AS bytes
        FROM raw_messages
        UNION ALL SELECT 'encoded_messages', topic, regexp_replace(hex(msg_value), '..', '\0 ', 'g')
        FROM encoded_messages
        UNION ALL SELECT 'access_points', topic, regexp_replace(hex(ip), '..', '\0 ', 'g')
        FROM access_points
        UNION ALL SELECT 'log_files', file_path,
            unnest(regexp_extract_all(regexp_replace(hex(file_bytes), '..', '\0 ', 'g'), '.*?0A |.+'))
        FROM log_files
    )
),
mentions AS (
    SELECT item, source_table, unnest(CASE source_table
        WHEN 'access_points' THEN [bytes]
        WHEN 'encoded_messages' THEN
            regexp_extract_all(bytes, '([89]. (80 ){0,8}00 |[01]. )((3[0-9]|2E) )+')
        ELSE regexp_extract_all(bytes, '((3[0-9]|2E) )+')
    END) AS found
    FROM items
),
hits AS (
    SELECT item, ip FROM mentions JOIN listed ON found = spelled
    UNION
    SELECT item, ip FROM (
        SELECT item, ('0x' || found[1:2])::INT % 128 AS zigzag,
            left(regexp_extract(found, '((3[0-9]|2E) )+'), 3 * (zigzag // 2)) AS spelled
        FROM mentions WHERE source_table = 'encoded_messages'
    ) JOIN listed USING (spelled) WHERE zigzag = 2 * length(ip)
),
located AS (
    SELECT source_table, location, item FROM items
    UNION ALL SELECT 'log_files', file_path, NULL FROM log_files
)
SELECT source_table, location, count(DISTINCT item) FILTER (ip IS NOT NULL) AS erased,
    count(item) FILTER (ip IS NULL) AS kept, count(DISTINCT ip) AS addresses
FROM located LEFT JOIN hits USING (item) GROUP BY ALL
