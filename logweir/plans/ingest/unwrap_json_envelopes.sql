WITH opened AS (SELECT *, $envelope_log AS content FROM $raw_lines)
SELECT topic, msg_partition, msg_offset,
    CASE WHEN text IS NULL THEN 'unreadable' WHEN content IS NULL THEN 'plain' ELSE 'envelope' END AS kind,
    text AS line, coalesce($line_fields.ip <> '', false) AS parses
FROM (SELECT * REPLACE (coalesce(content, text) AS text) FROM opened)
