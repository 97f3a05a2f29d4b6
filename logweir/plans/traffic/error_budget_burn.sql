WITH hours AS (
    SELECT topic, point_date, hour(stored_at), count(*) AS n, count(*) FILTER (failed) AS e
    FROM $points GROUP BY ALL
)
SELECT topic, point_date, sum(n)::BIGINT AS requests, sum(e)::BIGINT AS server_errors,
    sum(e) / sum(n) / 0.01 AS burn_rate, max(e / n / 0.01) AS worst_hour_burn_rate,
    (
        SELECT 1 - sum(e) / sum(n) / 0.01 FROM hours w
        WHERE w.topic = d.topic AND d.point_date - w.point_date BETWEEN 0 AND 6
    ) AS budget_left
FROM hours d GROUP BY topic, point_date
