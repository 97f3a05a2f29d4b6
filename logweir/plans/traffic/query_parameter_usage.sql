WITH pieces AS (
    SELECT topic, id, unnest(string_split(substr(u, strpos(u, '?') + 1), '&')) AS piece
    FROM (SELECT topic, row_number() OVER () AS id, split_part(url, '#', 1) AS u FROM access_points)
    WHERE contains(u, '?')
),
parameters AS (
    SELECT *, split_part(piece, '=', 1) AS param_name, substr(piece, length(param_name) + 2) AS value,
        count(*) OVER (PARTITION BY topic, param_name, value) AS n
    FROM pieces WHERE piece <> ''
)
SELECT topic, param_name, count(*) AS occurrences, count(DISTINCT id) AS requests,
    count(DISTINCT value) AS distinct_values, first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM parameters GROUP BY ALL
