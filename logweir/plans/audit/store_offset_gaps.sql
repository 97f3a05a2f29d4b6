SELECT topic, msg_partition, lag(msg_offset) OVER w + 1 AS gap_start, msg_offset - 1 AS gap_end,
    msg_offset - lag(msg_offset) OVER w - 1 AS missing,
    lag(stored_at) OVER w AS time_before, stored_at AS time_after
FROM $first_points
WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
