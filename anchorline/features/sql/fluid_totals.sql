-- Volumes by kind.
-- uses: last_day_events
SELECT subject_id, hadm_id, stay_id, ifnull(sum(amount) FILTER (kind = 'urine_output'), 0) AS urine_output,
    ifnull(sum(amount) FILTER (kind = 'colloid_bolus'), 0) AS col_amount,
    ifnull(sum(amount) FILTER (kind = 'crystalloid_bolus'), 0) AS cry_amount
FROM last_day_events GROUP BY ALL
