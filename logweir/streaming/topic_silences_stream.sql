WITH sent AS (SELECT DISTINCT topic, epoch_us(msg_time) AS t FROM raw_messages),
pauses AS (
    SELECT topic, t, lead(t) OVER (PARTITION BY topic ORDER BY t) AS next, max(t) OVER () AS newest
    FROM sent
)
SELECT topic, make_timestamp(t) AS silent_from, make_timestamp(coalesce(next, newest)) AS silent_until,
    (coalesce(next, newest) - t) // 1000000 AS silent_seconds, next IS NULL AS ongoing
FROM pauses WHERE coalesce(next, newest) - t > 600000000
