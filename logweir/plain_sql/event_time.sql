-- The column `timestamp_ns` as a UTC timestamp, floored to the microsecond.
make_timestamp(timestamp_ns // 1000 - (timestamp_ns % 1000 < 0)::INT)
