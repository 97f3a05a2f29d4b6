-- The hours that are forecast, with the plain hourly mean that a forecast is measured against.
WITH hours AS (
    SELECT *, hour_start::DATE < max(hour_start::DATE) OVER () AS past FROM $hourly_requests
)
SELECT topic, hour_start, requests AS actual,
    avg(requests) FILTER (past) OVER (PARTITION BY topic, hour(hour_start)) AS baseline
FROM hours
QUALIFY NOT past AND sum(requests) FILTER (past) OVER (PARTITION BY topic) > 0
