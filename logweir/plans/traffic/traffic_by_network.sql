WITH octets AS (
    SELECT DISTINCT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
        THEN TRY_CAST(string_split(ip, '.') AS BIGINT[]) END AS o
    FROM access_points
),
numbers AS (
    SELECT ip, CASE WHEN list_max(o) <= 255 THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END AS number
    FROM octets
),
placed AS (
    FROM numbers LEFT JOIN network_blocks ON number BETWEEN first_address AND last_address
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY last_address::HUGEINT - first_address, block_id) = 1
)
SELECT CASE WHEN number IS NULL THEN 'invalid' WHEN block_id IS NULL THEN 'uncovered' ELSE 'matched' END
        AS match_kind,
    block_id, network_name, country_code, count(*) AS requests, count(DISTINCT ip) AS addresses,
    sum(byte_count)::DECIMAL(38, 0) AS total_bytes
FROM access_points JOIN placed USING (ip) GROUP BY ALL
