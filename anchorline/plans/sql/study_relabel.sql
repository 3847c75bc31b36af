-- Each anchor's outcomes with high-flow oxygen counted as support, beside those without.
-- uses: anchor_failures, support_with_high_flow, feature_matrix
WITH repeats AS (
    SELECT subject_id, hadm_id, stay_id, count(*) AS matrix_rows FROM feature_matrix GROUP BY ALL
)
SELECT subject_id, hadm_id, stay_id, t AS extubate_time, matrix_rows,
    deathtime, time_to_death, dischtime, time_to_disch, reintubate_time, time_to_reintubation,
    support_time AS niv_time, support_duration AS niv_duration, time_to_support AS time_to_niv,
    old.niv_time AS old_niv_time, old.failed AS old_failed,
    greatest(old.failed, ifnull(support_time <= t + INTERVAL 48 HOUR, false)::INT) AS failed
FROM anchor_failures old
JOIN support_with_high_flow USING (subject_id, hadm_id, stay_id)
JOIN repeats USING (subject_id, hadm_id, stay_id)
