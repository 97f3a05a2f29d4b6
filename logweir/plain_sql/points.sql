-- Every stored row with what reports derive from it. Derived times are in UTC.
SELECT *,
    make_timestamp(epoch_us(point_time)) AS stored_at,
    make_timestamp(epoch_us(point_time))::DATE AS point_date,
    $event_time AS event_time,
    $server_error AS failed,
    $path AS path,
    array_to_string(
        list_transform(string_split($path, '/'), lambda p: if(regexp_full_match(p, '[0-9]+'), ':id', p)),
        '/'
    ) AS route
FROM access_points
