-- The 48 hours on either side of each purchase.
WITH purchases AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY anchor_time) AS anchor_num
    FROM (SELECT DISTINCT user_id, ts AS anchor_time FROM events WHERE event_type = 'purchase')
    WHERE user_id IS NOT NULL AND anchor_time IS NOT NULL
)
SELECT *, round(epoch_us(next_error_time - anchor_time) / 360000) / 1e4 AS hours_to_error
FROM purchases p, LATERAL (
    SELECT count(*) AS prior_events, count(DISTINCT event_type) AS prior_types,
        avg(value) FILTER (isfinite(value)) AS mean_value, min(value) FILTER (isfinite(value)) AS min_value,
        ifnull(sum(value) FILTER (isfinite(value)), 0) AS total_value
    FROM events e WHERE e.user_id = p.user_id AND ts >= anchor_time - INTERVAL 48 HOUR AND ts < anchor_time
), LATERAL (
    SELECT min(ts) AS next_error_time FROM events e
    WHERE e.user_id = p.user_id AND event_type = 'error' AND ts > anchor_time AND ts <= anchor_time + INTERVAL 48 HOUR
)
