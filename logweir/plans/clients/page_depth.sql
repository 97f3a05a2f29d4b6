WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT from_topic, from_path, to_topic, to_path FROM $moves),
pages AS MATERIALIZED (SELECT DISTINCT topic, path FROM $first_points),
reached(topic, path, depth, start_topic) USING KEY (topic, path) AS (
    SELECT topic, path, 0, topic FROM pages WHERE path = '/'
    UNION ALL
    SELECT to_topic, to_path, min(r.depth) + 1, min(r.start_topic)
    FROM reached r
    JOIN links ON from_topic = r.topic AND from_path = r.path
    ANTI JOIN recurring.reached known ON known.topic = to_topic AND known.path = to_path
    GROUP BY to_topic, to_path
)
SELECT topic, path, depth, start_topic FROM pages LEFT JOIN reached USING (topic, path)
