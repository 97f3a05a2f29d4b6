WITH daily AS (
    SELECT point_date, topic, route, count(*) AS n, count(*) FILTER (failed) AS e FROM $points GROUP BY ALL
)
SELECT point_date, topic, route, coalesce(now.n, 0) AS requests, coalesce(prior.n, 0) AS previous_requests,
    coalesce(now.e, 0) AS server_errors, coalesce(prior.e, 0) AS previous_errors,
    (requests - prior.n) / prior.n AS growth,
    CASE WHEN prior.n IS NULL THEN 'new' WHEN now.n IS NULL THEN 'gone' ELSE 'both' END AS presence
FROM daily now
FULL JOIN (SELECT * REPLACE (point_date + 1 AS point_date) FROM daily) prior USING (point_date, topic, route)
WHERE point_date IN (SELECT point_date FROM daily INTERSECT SELECT point_date + 1 FROM daily)
