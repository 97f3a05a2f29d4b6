WITH halves AS (
    SELECT *, list_transform(
        string_split(regexp_replace(split_part(ip, '%', 1), ':\d{1,3}(\.\d{1,3}){3}$', ':0:0'), '::'),
        lambda half: if(half = '', [], string_split(half, ':'))
    ) AS h
    FROM $points
),
expanded AS (
    SELECT *, CASE len(h)
        WHEN 1 THEN h[1]
        WHEN 2 THEN h[1] || list_transform(range(8 - len(h[1]) - len(h[2])), lambda n: '0') || h[2]
    END AS g
    FROM halves
)
SELECT topic, msg_partition, msg_offset, measurement, point_time,
    CASE
        WHEN point_date >= max(point_date) OVER () - 3 THEN ip
        WHEN regexp_full_match(ip, '(?i)((::|(0{1,4}:){5})ffff:)?\d{1,3}(\.\d{1,3}){3}')
            THEN regexp_replace(ip, '\d+$', '0')
        WHEN regexp_full_match(array_to_string(g, ':') || ':', '([[:xdigit:]]{1,4}:){8}') THEN regexp_replace(
            array_to_string(list_transform(g[1:3], lambda p: format('{:x}', ('0x' || p)::INT)), ':'),
            '((^|:)0)+$', ''
        ) || '::'
        ELSE ''
    END AS ip,
    timestamp_ns, method, url, http_version, status, byte_count
FROM expanded
