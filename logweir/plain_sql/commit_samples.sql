SELECT DISTINCT consumer_group, topic, msg_partition, scraped_at, metric_value AS committed_offset
FROM offset_scrapes WHERE metric = 'committed_offset' AND metric_value >= 0
