-- The earliest point of each message.
SELECT * FROM $points
QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset ORDER BY point_time) = 1
