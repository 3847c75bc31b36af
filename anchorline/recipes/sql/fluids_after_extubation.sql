-- Nothing to sum gives 0.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), w.* FROM anchors a, LATERAL (
    SELECT ifnull(sum(amount) FILTER (kind = 'urine_output'), 0) AS urine_output,
        ifnull(sum(amount) FILTER (kind = 'colloid_bolus'), 0) AS col_amount,
        ifnull(sum(amount) FILTER (kind = 'crystalloid_bolus'), 0) AS cry_amount
    FROM stay_events e WHERE e.stay_id = a.stay_id AND charttime > t AND charttime <= t + INTERVAL 24 HOUR
) w
