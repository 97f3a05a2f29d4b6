WITH RECURSIVE visits AS MATERIALIZED (
    SELECT path, unnest(list(DISTINCT ip)) AS ip
    FROM $points GROUP BY path
    HAVING bool_and(status IN ('403', '404')) AND count(DISTINCT ip) BETWEEN 2 AND 5
),
linked(ip, other) AS (
    SELECT ip, ip FROM visits
    UNION
    SELECT linked.ip, b.ip FROM linked JOIN visits a ON a.ip = other JOIN visits b USING (path)
)
SELECT ip, min(other) AS campaign, count(*) AS campaign_size,
    (SELECT count(*) FROM visits WHERE visits.ip = linked.ip) AS telltale_paths
FROM linked GROUP BY ip
