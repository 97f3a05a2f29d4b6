WITH pairs AS (
    SELECT *, end_offset > committed_offset AS waiting, lead(scraped_at) OVER w IS NULL AS is_last,
        row_number() OVER w - row_number() OVER (
            PARTITION BY consumer_group, topic, msg_partition, committed_offset, waiting ORDER BY scraped_at
        ) AS run
    FROM $commit_samples JOIN $end_samples USING (topic, msg_partition, scraped_at)
    WINDOW w AS (PARTITION BY consumer_group, topic, msg_partition ORDER BY scraped_at)
)
SELECT consumer_group, topic, msg_partition, min(scraped_at) AS stall_start, max(scraped_at) AS stall_end,
    committed_offset, count(*) AS samples, max(end_offset - committed_offset) AS peak_lag,
    bool_or(is_last) AS ongoing
FROM pairs WHERE waiting
GROUP BY consumer_group, topic, msg_partition, committed_offset, run
HAVING epoch_us(stall_end) - epoch_us(stall_start) >= 60000000
