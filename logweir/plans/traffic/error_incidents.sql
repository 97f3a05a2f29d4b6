WITH bad AS (
    SELECT topic, time_bucket(INTERVAL 5 MINUTE, event_time) AS t, count(*) AS n,
        count(*) FILTER (failed) AS e, list(ip) FILTER (failed) AS hit
    FROM $points GROUP BY ALL HAVING e >= 2 AND e * 5 >= n
),
paused AS (SELECT *, epoch(t) - epoch(lag(t) OVER (PARTITION BY topic ORDER BY t)) > 900 AS opens FROM bad),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic ORDER BY t) AS incident FROM paused)
SELECT topic, min(t) AS incident_start, max(t) + INTERVAL 5 MINUTE AS incident_end, count(*) AS bad_windows,
    sum(n)::BIGINT AS requests, sum(e)::BIGINT AS server_errors,
    len(list_distinct(flatten(list(hit)))) AS addresses_hit, max(e / n) AS peak_share
FROM numbered GROUP BY topic, incident
