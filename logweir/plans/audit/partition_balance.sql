WITH messages AS (
    SELECT *, make_timestamp(epoch_us(msg_time))::DATE AS msg_date,
        count(DISTINCT msg_partition) OVER (PARTITION BY topic) AS partitions,
        max(epoch_us(msg_time)) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
            - epoch_us(msg_time) AS behind
    FROM raw_messages
)
SELECT topic, msg_partition, msg_date, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) * max(partitions) / sum(count(*)) OVER (PARTITION BY topic, msg_date) AS load_ratio,
    count(*) FILTER (behind > 0) AS out_of_order, max(behind) AS max_behind_us
FROM messages GROUP BY 1, 2, 3
