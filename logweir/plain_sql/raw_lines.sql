-- Every raw message with its text, fields and outcome.
WITH texts AS (SELECT *, TRY(decode(msg_value)) AS text FROM raw_messages),
cut AS (SELECT *, $line_fields AS f FROM texts),
fields AS (SELECT * EXCLUDE (f), unnest(CASE WHEN f.ip <> '' THEN f END) FROM cut),
typed AS (SELECT *, $timestamp_ns AS timestamp_ns, $byte_count AS byte_count FROM fields)
SELECT *, $outcome AS outcome FROM typed
