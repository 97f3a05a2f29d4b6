WITH stored AS (
    SELECT topic, msg_partition, msg_offset, point_time,
        struct_pack(ip, timestamp_ns, method, url, http_version, status, byte_count) AS old
    FROM $first_points
),
replayed AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_time,
        struct_pack(ip, timestamp_ns, method, url, http_version, status, byte_count) AS new
    FROM $records WHERE outcome = 'accepted'
)
SELECT topic, msg_partition, msg_offset, coalesce(point_time, msg_time) AS point_time,
    unnest(coalesce(new, old)),
    CASE
        WHEN old IS NULL THEN 'inserted' WHEN old <> new THEN 'updated' ELSE 'unchanged'
    END AS merge_action
FROM stored FULL JOIN replayed USING (topic, msg_partition, msg_offset)
