-- The features by which addresses are clustered.
SELECT ip, log10(count(*)) AS log_requests,
    avg(regexp_full_match(status, '4[0-9][0-9]')::INT) AS refused_share,
    avg((method <> 'GET')::INT) AS non_get_share,
    count(DISTINCT path) / count(*) AS path_variety
FROM $points GROUP BY ip
