-- Each address's verdict, with its share of 4xx responses as the score for a model to beat.
WITH verdicts AS (
    FROM address_labels WHERE is_bot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY reviewed_at DESC, is_bot DESC) = 1
)
SELECT ip, is_bot AS verdict,
    CASE
        WHEN is_bot IS NULL THEN 'none'
        WHEN reviewed_at < TIMESTAMPTZ '2025-03-24 00:00:00+00' THEN 'train'
        ELSE 'test'
    END AS data_split,
    count(*) AS requests, avg((status LIKE '4%')::INT) AS bot_score
FROM access_points LEFT JOIN verdicts USING (ip) GROUP BY ALL
