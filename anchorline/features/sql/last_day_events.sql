-- The stay's events in the 24 hours before each anchor, or one row of nulls.
-- uses: anchors
SELECT a.* EXCLUDE (t), kind, amount, blood_products, system_active
FROM anchors a LEFT JOIN stay_events e ON e.stay_id = a.stay_id AND charttime >= t - INTERVAL 24 HOUR AND charttime < t
