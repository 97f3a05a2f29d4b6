-- The figures that the daily sketches estimate.
WITH days AS (SELECT topic, point_date, count(*) AS requests FROM $points GROUP BY ALL)
SELECT topic, d.point_date, requests,
    count(DISTINCT ip) FILTER (p.point_date = d.point_date) AS day_addresses,
    count(DISTINCT ip) AS week_addresses
FROM days d JOIN $points p USING (topic)
WHERE d.point_date - p.point_date BETWEEN 0 AND 6
GROUP BY topic, d.point_date, requests
