SELECT c.*, max(e.scraped_at) AS caught_up_to,
    (epoch_us(c.scraped_at) - epoch_us(max(e.scraped_at))) / 1000000 AS lag_seconds
FROM $commit_samples c
LEFT JOIN $end_samples e
    ON e.topic = c.topic AND e.msg_partition = c.msg_partition AND end_offset <= committed_offset
    AND e.scraped_at <= c.scraped_at AND epoch_us(e.scraped_at) >= epoch_us(c.scraped_at) - 3600000000
GROUP BY 1, 2, 3, 4, 5
