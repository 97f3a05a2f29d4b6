WITH attempts AS (
    SELECT *, regexp_full_match(status, '2[0-9][0-9]') AS granted,
        count(*) FILTER (granted) OVER (
            PARTITION BY ip, topic, path ORDER BY timestamp_ns, msg_partition, msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS successes_before
    FROM $first_points
)
SELECT topic, s.msg_partition, s.msg_offset, ip, path, s.timestamp_ns AS granted_ns, count(*) AS denials,
    min(d.timestamp_ns) AS first_denied_ns
FROM attempts s JOIN attempts d USING (ip, topic, path, successes_before)
WHERE s.granted AND d.status IN ('401', '403') AND s.timestamp_ns::HUGEINT - d.timestamp_ns <= 600000000000
GROUP BY ALL HAVING denials >= 5
