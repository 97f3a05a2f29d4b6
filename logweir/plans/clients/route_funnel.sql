WITH RECURSIVE steps(step_number, topic, method, route) AS (
    VALUES (1, 'user_avro', 'POST', '/session/open'), (2, 'mail_avro', 'GET', '/folder/:id'),
        (3, 'mail_avro', 'GET', '/compose'), (4, 'mail_avro', 'POST', '/dispatch')
),
taken AS (
    SELECT DISTINCT ip, step_number, timestamp_ns::HUGEINT AS ns, event_time::DATE AS day
    FROM $first_points JOIN steps USING (topic, method, route)
    WHERE regexp_full_match(status, '2[0-9][0-9]')
),
chains AS (
    SELECT ip, day AS start_date, ns AS start_ns, ns, step_number FROM taken WHERE step_number = 1
    UNION ALL
    SELECT c.ip, start_date, start_ns, min(t.ns), t.step_number
    FROM chains c JOIN taken t ON t.ip = c.ip AND t.step_number = c.step_number + 1
    WHERE t.ns > c.ns AND t.ns <= start_ns + 1800000000000
    GROUP BY c.ip, start_date, start_ns, t.step_number
),
counted AS (
    SELECT start_date, steps.step_number,
        count(DISTINCT ip) FILTER (chains.step_number = steps.step_number) AS addresses
    FROM chains, steps GROUP BY ALL
)
SELECT *,
    addresses / nullif(lag(addresses) OVER (PARTITION BY start_date ORDER BY step_number), 0) AS step_share
FROM counted
