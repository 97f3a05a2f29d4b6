WITH stamps AS (
    SELECT topic, msg_time, if(content IS NULL, 'plain', 'envelope') AS producer,
        regexp_extract(coalesce(content, text), '\[([^\]]*)\]', 1) AS "timestamp"
    FROM (SELECT *, $envelope_log AS content FROM $raw_lines)
),
shifted AS (
    SELECT *, $timestamp_ns::HUGEINT - epoch_us(msg_time)::HUGEINT * 1000 + 450000000000 AS ns FROM stamps
)
SELECT topic, producer, ((ns // 900000000000 - (ns % 900000000000 < 0)::INT) * 15)::BIGINT AS shift_minutes,
    count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY topic, producer) AS message_share,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM shifted WHERE ns IS NOT NULL GROUP BY 1, 2, 3
