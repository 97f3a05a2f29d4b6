SELECT DISTINCT topic, msg_partition, scraped_at, metric_value AS end_offset
FROM offset_scrapes WHERE metric = 'end_offset' AND consumer_group = '' AND metric_value >= 0
