-- The last value of each panel's measures before each anchor.
-- uses: anchors, lab_values
SELECT subject_id, hadm_id, stay_id, panel, measure, charttime AS result_time, value AS result_value,
    epoch_us(t - charttime) / 36e8 AS age_hours
FROM anchors JOIN lab_values USING (subject_id)
WHERE charttime < t AND (panel <> 'bg' OR specimen_pred IN ('ART.', 'ART'))
QUALIFY row_number() OVER (PARTITION BY subject_id, hadm_id, stay_id, panel, measure ORDER BY charttime DESC, value) = 1
