-- All the response sizes whose percentiles are estimated.
SELECT topic, method, point_date, list(byte_count ORDER BY byte_count) AS sizes
FROM $points WHERE byte_count >= 0 GROUP BY ALL
