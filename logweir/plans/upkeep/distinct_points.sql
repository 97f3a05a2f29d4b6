-- The rows that the sample is drawn from.
SELECT DISTINCT * EXCLUDE (measurement), $server_error AS failed FROM access_points
