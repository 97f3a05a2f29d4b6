WITH RECURSIVE links AS MATERIALIZED (
    SELECT [from_topic, from_path] AS src, [to_topic, to_path] AS dst, count(*) AS moves
    FROM $moves WHERE src <> dst GROUP BY ALL
),
pages AS MATERIALIZED (
    SELECT page, count(*) OVER () AS n,
        (SELECT coalesce(sum(moves), 0) FROM links WHERE dst = page)::BIGINT AS moves_in,
        (SELECT coalesce(sum(moves), 0) FROM links WHERE src = page)::BIGINT AS moves_out
    FROM (SELECT DISTINCT [topic, path] AS page FROM $first_points)
),
ranks AS (
    SELECT *, 0 AS step, 1 / n AS importance FROM pages
    UNION ALL (
        WITH latest AS (SELECT * FROM ranks WHERE step < 20),
        received AS (
            SELECT dst AS page, sum(importance * moves / moves_out) AS amount
            FROM latest JOIN links ON src = latest.page GROUP BY dst
        )
        SELECT page, n, moves_in, moves_out, step + 1,
            0.15 / n + 0.85 * (coalesce(amount, 0) + sum(if(moves_out = 0, importance, 0)) OVER () / n)
        FROM latest LEFT JOIN received USING (page)
    )
)
SELECT page[1] AS topic, page[2] AS path, moves_in, moves_out, importance FROM ranks WHERE step = 20
