-- One row per anchor and numeric feature, null or not. An anchor that the matrix repeats takes the highest value.
-- uses: feature_matrix, anchor_failures
WITH numeric_features AS (
    SELECT * EXCLUDE (
        starttime, endtime, extubate_time, gender, anchor_year_group, admission_type, ethnicity,
        deathtime, time_to_death, dischtime, time_to_disch, reintubate_time, time_to_reintubation,
        niv_time, niv_duration, time_to_niv
    ) FROM feature_matrix
), cases AS (
    SELECT subject_id, hadm_id, stay_id, max(COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id)))::DOUBLE
    FROM numeric_features GROUP BY subject_id, hadm_id, stay_id
), long AS (
    FROM cases UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id))))
)
SELECT long.*, t, failed FROM long JOIN anchor_failures USING (subject_id, hadm_id, stay_id)
