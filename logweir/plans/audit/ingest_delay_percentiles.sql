WITH delays AS (
    SELECT topic, date_trunc('hour', stored_at) AS hour_start, count(*) AS points,
        list_sort(list(epoch_us(stored_at) - epoch_us(event_time))) AS d
    FROM $first_points GROUP BY ALL
)
SELECT topic, hour_start, points, d[(50 * points + 99) // 100] AS p50_us,
    d[(95 * points + 99) // 100] AS p95_us, d[(99 * points + 99) // 100] AS p99_us, d[-1] AS max_us,
    len(list_filter(d, lambda x: x < 0)) AS early, len(list_filter(d, lambda x: x > 60000000)) AS late
FROM delays
