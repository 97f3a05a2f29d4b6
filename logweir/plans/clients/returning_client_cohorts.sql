WITH cohorts AS (
    SELECT topic, ip, min(point_date) AS cohort_date,
        count(*) OVER (PARTITION BY topic, min(point_date)) AS cohort_size
    FROM $points GROUP BY topic, ip
)
SELECT topic, cohort_date, (point_date - cohort_date)::INT AS days_later,
    count(DISTINCT ip) AS active_addresses, cohort_size, count(DISTINCT ip) / cohort_size AS return_share
FROM $points JOIN cohorts USING (topic, ip) GROUP BY topic, cohort_date, days_later, cohort_size
