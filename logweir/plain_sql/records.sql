-- Every encoded row with its fields, first fault and outcome. Values are walked as hex text.
WITH RECURSIVE walk(msg_value, rest, fields, padded, fault) AS (
    SELECT DISTINCT msg_value, hex(msg_value), []::VARCHAR[], false, NULL::VARCHAR
    FROM encoded_messages WHERE msg_value IS NOT NULL
    UNION ALL
    SELECT msg_value, substr(body, 2 * size + 1), list_append(fields, field),
        padded OR (length(varint) > 2 AND varint LIKE '%00'),
        CASE
            WHEN regexp_matches(rest, '^([89A-F].){10}') OR zigzag % 2 = 1 THEN 'bad_length'
            WHEN varint = '' OR zigzag > length(body) THEN 'truncated'
            WHEN field IS NULL THEN 'bad_utf8'
        END
    FROM (
        SELECT *, TRY(decode(unhex(substr(body, 1, 2 * size)))) AS field
        FROM (
            SELECT *, least(zigzag // 2, length(body))::BIGINT AS size
            FROM (
                SELECT *, substr(rest, length(varint) + 1) AS body,
                    list_sum(list_transform(
                        regexp_extract_all(varint, '..'),
                        lambda b, i: (('0x' || b)::INT % 128)::HUGEINT << (7 * (i - 1))::HUGEINT
                    )) AS zigzag
                FROM (
                    SELECT *, regexp_extract(rest, '^([89A-F].){0,9}[0-7].') AS varint
                    FROM walk WHERE fault IS NULL AND len(fields) < 7
                )
            )
        )
    )
),
ended AS (
    SELECT *, CASE WHEN fault IS NULL THEN fields END AS f
    FROM walk WHERE fault IS NOT NULL OR len(fields) = 7
),
fields AS (
    SELECT m.*, if(msg_value IS NULL, 'null_value', fault) AS fault, padded,
        length(rest) // 2 AS unread, f[1] AS ip, f[2] AS "timestamp", f[3] AS method, f[4] AS url,
        f[5] AS http_version, f[6] AS status, f[7] AS byte
    FROM encoded_messages m LEFT JOIN ended USING (msg_value)
),
typed AS (SELECT *, $timestamp_ns AS timestamp_ns, $byte_count AS byte_count FROM fields)
SELECT *, replace($outcome, 'unparsed', 'avro') AS outcome FROM typed
