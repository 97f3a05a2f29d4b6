WITH frequencies AS (
    SELECT topic, field_name, value, count(*) AS n
    FROM (SELECT DISTINCT * FROM $records WHERE fault IS NULL)
    UNPIVOT (value FOR field_name IN (ip, "timestamp", method, url, http_version, status, byte))
    GROUP BY ALL
)
SELECT topic, field_name, sum(n)::BIGINT AS records, sum(if(value = '', n, 0))::BIGINT AS empty_values,
    sum(if(regexp_matches(value, '[^\x00-\x7f]'), n, 0))::BIGINT AS non_ascii_values,
    count(*) AS distinct_values, min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length, first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM frequencies GROUP BY ALL
