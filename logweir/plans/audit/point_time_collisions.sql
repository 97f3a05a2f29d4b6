WITH instants AS (
    SELECT measurement, stored_at, count(*) AS n, count(DISTINCT topic) AS topics
    FROM (SELECT DISTINCT * FROM $points) GROUP BY ALL
)
SELECT measurement, date_trunc('hour', stored_at) AS hour_start, sum(n)::BIGINT AS points,
    count(*) AS survivors, sum(n - 1)::BIGINT AS overwritten, max(n) AS largest_pileup,
    count(*) FILTER (topics > 1) AS mixed_instants
FROM instants GROUP BY ALL
