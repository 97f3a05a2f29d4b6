-- Requests of every topic in every hour of every date with points.
SELECT topic, hour_start, coalesce(requests, 0) AS requests
FROM (
    SELECT topic, point_date + to_hours(h) AS hour_start
    FROM (SELECT DISTINCT topic FROM access_points), (SELECT DISTINCT point_date FROM $points), range(24) r(h)
)
LEFT JOIN (
    SELECT topic, date_trunc('hour', stored_at) AS hour_start, count(*) AS requests
    FROM $points GROUP BY ALL
) USING (topic, hour_start)
