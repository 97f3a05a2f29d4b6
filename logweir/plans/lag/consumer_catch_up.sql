WITH lags AS (
    SELECT *, greatest(end_offset - committed_offset, 0) AS behind, make_timestamp(epoch_us(scraped_at)) AS t
    FROM $commit_samples JOIN $end_samples USING (topic, msg_partition, scraped_at)
),
partitions AS (
    SELECT consumer_group, topic, msg_partition, date_trunc('hour', t) AS hour_start,
        first(behind ORDER BY t) AS opening, last(behind ORDER BY t) AS closing,
        epoch(max(t) - min(t)) AS elapsed
    FROM lags GROUP BY ALL
)
SELECT consumer_group, topic, hour_start, sum(closing)::BIGINT AS closing_lag,
    sum(closing - opening)::BIGINT AS lag_change,
    count(*) FILTER (closing > 0 AND closing >= opening) AS stuck_partitions,
    CASE WHEN stuck_partitions = 0 THEN
        max(if(closing = 0, 0, elapsed * closing / (opening - closing)))
    END AS seconds_to_catch_up
FROM partitions GROUP BY consumer_group, topic, hour_start
