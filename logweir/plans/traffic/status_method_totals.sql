SELECT grouping(t, m, c)::INT AS rolled_up, coalesce(t, '*') AS topic, coalesce(m, '*') AS method,
    coalesce(c, '*') AS status_class, count(*) AS requests, count(DISTINCT ip) AS addresses,
    sum(byte_count)::DECIMAL(38, 0) AS total_bytes
FROM (
    SELECT ip, byte_count, topic AS t, method AS m,
        if(regexp_full_match(status, '[1-5][0-9][0-9]'), status[1] || 'xx', 'other') AS c
    FROM access_points
)
GROUP BY CUBE (t, m, c) HAVING requests > 0
