WITH closing AS (
    SELECT *, date_trunc('minute', make_timestamp(epoch_us(scraped_at))) AS minute_start,
        greatest(end_offset - committed_offset, 0) AS behind
    FROM $commit_samples JOIN $end_samples USING (topic, msg_partition, scraped_at)
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY consumer_group, topic, msg_partition, minute_start)
)
SELECT consumer_group, topic, minute_start, count(*) AS partition_count, sum(behind)::BIGINT AS total_lag,
    max(behind) AS max_lag, first(msg_partition ORDER BY behind DESC, msg_partition) AS worst_partition
FROM closing GROUP BY ALL
