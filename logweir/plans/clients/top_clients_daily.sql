SELECT point_date, row_number() OVER w::INT AS place, ip, count(*) AS requests,
    count(DISTINCT topic) AS topics, sum(byte_count)::DECIMAL(38, 0) AS total_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY point_date) AS request_share,
    sum(count(*)) OVER w / sum(count(*)) OVER (PARTITION BY point_date) AS running_share
FROM $points GROUP BY point_date, ip
WINDOW w AS (PARTITION BY point_date ORDER BY count(*) DESC, ip)
QUALIFY place <= 20
