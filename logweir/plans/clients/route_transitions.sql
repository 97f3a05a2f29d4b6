SELECT from_topic, from_route, to_topic, to_route, count(*) AS moves, count(DISTINCT ip) AS addresses,
    count(*) / sum(count(*)) OVER (PARTITION BY from_topic, from_route) AS move_share
FROM $moves GROUP BY 1, 2, 3, 4
