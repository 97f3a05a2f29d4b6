WITH windows AS (
    SELECT topic, date_trunc('minute', make_timestamp(epoch_us(msg_time))) - to_minutes(back) AS window_start,
        count(*) AS requests, count(*) FILTER ($server_error) AS server_errors
    FROM $raw_lines, range(5) r(back)
    WHERE outcome <> 'unparsed'
    GROUP BY ALL
)
SELECT topic, window_start, window_start + INTERVAL 5 MINUTE AS window_end, requests, server_errors,
    server_errors / requests AS error_share
FROM windows WHERE server_errors >= 3 AND server_errors * 10 > requests
