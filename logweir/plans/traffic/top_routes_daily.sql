SELECT topic, point_date,
    row_number() OVER (PARTITION BY topic, point_date ORDER BY count(*) DESC, route, method)::INT AS place,
    method, route, count(*) AS requests, count(DISTINCT ip) AS addresses,
    count(*) FILTER (failed) AS server_errors,
    count(*) / sum(count(*)) OVER (PARTITION BY topic, point_date) AS request_share
FROM $points GROUP BY topic, point_date, method, route QUALIFY place <= 10
