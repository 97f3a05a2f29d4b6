-- The first failed check of a typed row.
CASE
    WHEN ip IS NULL THEN 'unparsed'
    WHEN timestamp_ns IS NULL THEN 'timestamp'
    WHEN byte_count IS NULL THEN 'byte'
    ELSE 'accepted'
END
