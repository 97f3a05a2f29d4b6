WITH ranges AS (
    FROM (SELECT topic, msg_partition, min(msg_offset) AS low FROM encoded_messages GROUP BY ALL)
    JOIN (SELECT topic, msg_partition, max(msg_offset) AS high FROM access_points GROUP BY ALL)
        USING (topic, msg_partition)
),
pairs AS (
    SELECT topic, msg_partition, msg_offset, outcome, point_time,
        (m.ip, m.timestamp_ns, m.method, m.url, m.http_version, m.status, m.byte_count)
            <> (p.ip, p.timestamp_ns, p.method, p.url, p.http_version, p.status, p.byte_count) AS differs
    FROM (SELECT DISTINCT * FROM $records) m
    FULL JOIN access_points p USING (topic, msg_partition, msg_offset)
)
SELECT topic, msg_partition, msg_offset, count(point_time) AS point_rows,
    CASE
        WHEN outcome IS NULL THEN 'orphan'
        WHEN point_rows = 0 AND outcome <> 'accepted' THEN 'rejected'
        WHEN point_rows = 0 THEN 'lost'
        WHEN outcome <> 'accepted' OR bool_or(differs) THEN 'differs'
        WHEN point_rows > 1 THEN 'duplicated'
        ELSE 'ok'
    END AS finding
FROM pairs JOIN ranges USING (topic, msg_partition)
WHERE msg_offset BETWEEN low AND high
GROUP BY topic, msg_partition, msg_offset, outcome
