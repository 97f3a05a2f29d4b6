-- The requests that can be published, with their time in UTC.
SELECT *, make_timestamp(epoch_us(requested_at)) AS utc_time
FROM request_records WHERE COLUMNS(*) IS NOT NULL AND service IN ('user', 'post', 'mail')
