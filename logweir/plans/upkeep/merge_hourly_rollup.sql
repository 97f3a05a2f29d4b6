SELECT topic, date_trunc('hour', event_time) AS hour_start, status, count(*) AS requests,
    sum(byte_count)::DECIMAL(38, 0) AS total_bytes, min(byte_count) AS min_bytes,
    max(byte_count) AS max_bytes, max(stored_at) AS last_point_time
FROM $points GROUP BY ALL
