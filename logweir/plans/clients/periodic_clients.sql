WITH seconds AS (SELECT DISTINCT ip, topic, path, epoch(date_trunc('second', event_time)) AS s FROM $points),
pauses AS (
    SELECT *, s - lag(s) OVER (PARTITION BY ip, topic, path, floor(s / 86400) ORDER BY s) AS pause
    FROM seconds
),
classes AS (
    SELECT ip, topic, path, floor(ln(pause) / ln(1.2)), count(*) AS n, avg(pause) AS period_seconds
    FROM pauses WHERE pause IS NOT NULL GROUP BY ALL
),
commonest AS (
    SELECT ip, topic, path, (sum(n) OVER (PARTITION BY ip, topic, path))::BIGINT AS pauses,
        period_seconds, n / pauses AS regularity
    FROM classes
    QUALIFY row_number() OVER (PARTITION BY ip, topic, path ORDER BY n DESC, period_seconds DESC) = 1
)
FROM commonest WHERE pauses >= 20 AND regularity >= 0.5 AND period_seconds >= 10
