WITH marked AS (
    SELECT *, min(msg_offset) FILTER (outcome = 'unparsed') OVER (PARTITION BY topic, msg_partition)
        AS blocking_offset
    FROM $raw_lines
),
split AS (SELECT *, coalesce(msg_offset < blocking_offset, true) AS sent FROM marked)
SELECT topic, msg_partition, blocking_offset,
    max(hex(msg_value)) FILTER (msg_offset = blocking_offset) AS blocking_hex,
    count(*) FILTER (sent) AS published,
    coalesce(sum(length($record_hex) // 2) FILTER (sent), 0)::BIGINT AS published_bytes,
    count(*) FILTER (NOT sent) AS held, count(*) FILTER (outcome = 'unparsed') AS unparsed
FROM split GROUP BY topic, msg_partition, blocking_offset
