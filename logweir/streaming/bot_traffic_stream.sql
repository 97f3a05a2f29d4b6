WITH judged AS (
    SELECT topic, make_timestamp(epoch_us(msg_time)) AS sent, byte_count, (
        SELECT is_bot FROM address_labels review
        WHERE review.ip = line.ip AND reviewed_at <= msg_time AND is_bot IS NOT NULL
        ORDER BY reviewed_at DESC, is_bot DESC LIMIT 1
    ) AS is_bot
    FROM $raw_lines line WHERE outcome = 'accepted'
),
totals AS (
    SELECT topic, date_trunc('hour', sent) AS hour_start,
        CASE WHEN is_bot THEN 'bot' WHEN NOT is_bot THEN 'person' ELSE 'unreviewed' END AS client_kind,
        count(*) AS requests, sum(byte_count)::DECIMAL(38, 0) AS total_bytes
    FROM judged GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY topic, hour_start) AS request_share FROM totals
