WITH marked AS (SELECT *, stored_at >= max(stored_at) OVER () - INTERVAL 168 HOUR AS stays FROM $points)
SELECT point_date, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS expired,
    coalesce(sum(byte_count) FILTER (stays), 0)::DECIMAL(38, 0) AS kept_bytes,
    min(stored_at) FILTER (stays) AS oldest_kept
FROM marked GROUP BY ALL
