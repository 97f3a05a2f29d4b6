WITH typical AS (
    SELECT *, median(requests) OVER (PARTITION BY topic, hour(hour_start)) AS usual FROM $hourly_requests
),
scattered AS (
    SELECT *, median(abs(requests - usual)) OVER (PARTITION BY topic, hour(hour_start)) AS spread FROM typical
)
SELECT *, (requests - usual) / greatest(spread, 1) AS score, abs(score) > 5 AS is_anomaly FROM scattered
