WITH steps AS (
    SELECT *, end_offset - lag(end_offset) OVER (PARTITION BY topic, msg_partition ORDER BY scraped_at) AS d
    FROM $end_samples
)
SELECT topic, date_trunc('minute', make_timestamp(epoch_us(scraped_at))) AS minute_start,
    sum(if(d < 0, end_offset, d))::BIGINT AS produced, produced / 60 AS per_second,
    count(*) FILTER (d < 0) AS resets, count(DISTINCT msg_partition) AS partition_count
FROM steps WHERE d IS NOT NULL GROUP BY 1, 2
