WITH messages AS (
    SELECT 'raw_messages' AS source_table, * FROM raw_messages
    UNION BY NAME
    SELECT 'encoded_messages' AS source_table, * FROM encoded_messages
),
aged AS (
    SELECT *, max(epoch_us(msg_time)) OVER (PARTITION BY source_table) - epoch_us(msg_time) AS age
    FROM messages
),
cut AS (
    SELECT *, coalesce(min(msg_offset) FILTER (age <= 86400000000) OVER w, max(msg_offset) OVER w + 1)
        AS start_offset
    FROM aged WINDOW w AS (PARTITION BY source_table, topic, msg_partition)
)
SELECT source_table, topic, msg_partition, start_offset,
    count(*) FILTER (msg_offset >= start_offset) AS kept,
    count(*) FILTER (msg_offset < start_offset) AS expired,
    coalesce(sum(octet_length(msg_value)) FILTER (msg_offset >= start_offset), 0)::BIGINT AS kept_bytes
FROM cut GROUP BY ALL
