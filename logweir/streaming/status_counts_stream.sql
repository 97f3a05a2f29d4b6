SELECT topic, date_trunc('minute', $event_time) AS minute_start, status, count(*) AS requests,
    sum(byte_count)::DECIMAL(38, 0) AS total_bytes
FROM $records
WHERE outcome = 'accepted' AND abs(epoch_us($event_time) - epoch_us(msg_time)) <= 600000000
GROUP BY ALL
