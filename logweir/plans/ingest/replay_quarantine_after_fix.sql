WITH rejects AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, outcome AS old_reason, ip, method, url,
        http_version, status, byte_count, regexp_extract(
            "timestamp",
            '^[ \t\r\n]*(?:(\d{4}-\d\d-\d\d)[Tt ]|(\d\d/[A-Za-z]{3}/\d{4}):)([0-9:.,]+)(?: ?([Zz]|[+-]\d\d:?\d\d))?[ \t\r\n]*$',
            ['iso', 'named', 'clock', 'zone']
        ) AS t
    FROM $records WHERE outcome <> 'accepted'
),
restated AS (
    SELECT *, coalesce(strftime(try_strptime(t.named, '%d/%b/%Y'), '%Y-%m-%d'), t.iso) || 'T' || t.clock
        || CASE length(t.zone) WHEN 0 THEN '+09:00' WHEN 1 THEN 'Z' ELSE t.zone[1:3] || ':' || t.zone[-2:] END
        AS "timestamp"
    FROM rejects
),
judged AS (
    SELECT *, replace($outcome, 'unparsed', 'avro') AS outcome
    FROM (SELECT *, $timestamp_ns AS timestamp_ns FROM restated)
)
SELECT topic, msg_partition, msg_offset, old_reason, outcome,
    unnest(CASE WHEN outcome = 'accepted' THEN
        struct_pack(ip, timestamp_ns, method, url, http_version, status, byte_count)
    END)
FROM judged
