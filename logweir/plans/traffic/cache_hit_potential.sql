WITH RECURSIVE gets AS (
    SELECT topic, url, route, lifetime_seconds, greatest(byte_count, 0) AS size,
        epoch(date_trunc('second', event_time))::BIGINT AS second,
        row_number() OVER (
            PARTITION BY topic, url, lifetime_seconds ORDER BY timestamp_ns, msg_partition, msg_offset
        ) AS turn
    FROM $first_points, (VALUES (60), (3600)) lifetimes(lifetime_seconds)
    WHERE method = 'GET' AND status = '200'
),
misses AS (
    SELECT topic, url, lifetime_seconds, turn, second FROM gets WHERE turn = 1
    UNION ALL
    SELECT topic, url, lifetime_seconds, min(gets.turn), min(gets.second)
    FROM misses JOIN gets USING (topic, url, lifetime_seconds)
    WHERE gets.second >= misses.second + lifetime_seconds
    GROUP BY topic, url, lifetime_seconds
),
judged AS (
    SELECT gets.*, misses.second IS NULL AS is_hit
    FROM gets LEFT JOIN misses USING (topic, url, lifetime_seconds, turn)
)
SELECT topic, route, lifetime_seconds, count(*) AS requests, count(*) FILTER (is_hit) AS hits,
    hits / requests AS hit_share, sum(if(is_hit, size, 0))::DECIMAL(38, 0) AS bytes_saved
FROM judged GROUP BY topic, route, lifetime_seconds
