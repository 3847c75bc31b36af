-- The numbers of each case that differ between the matrix of all rows and that of the sound ones.
-- uses: corrected_matrix, feature_matrix
WITH numbers AS (
    SELECT * EXCLUDE (
        starttime, endtime, extubate_time, gender, anchor_year_group, admission_type, ethnicity,
        deathtime, dischtime, reintubate_time, niv_time
    ) FROM (SELECT false AS is_new, * FROM feature_matrix UNION ALL SELECT true, * FROM corrected_matrix)
), cases AS (
    SELECT is_new, subject_id, hadm_id, stay_id, count(*)::DOUBLE AS matrix_rows,
        max(COLUMNS(* EXCLUDE (is_new, subject_id, hadm_id, stay_id)))::DOUBLE
    FROM numbers GROUP BY is_new, subject_id, hadm_id, stay_id
), long AS (
    FROM cases UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (is_new, subject_id, hadm_id, stay_id))))
)
SELECT subject_id, hadm_id, stay_id, column_name,
    coalesce(max(value) FILTER (NOT is_new), if(column_name = 'matrix_rows', 0, NULL)) AS old_value,
    coalesce(max(value) FILTER (is_new), if(column_name = 'matrix_rows', 0, NULL)) AS new_value
FROM long
GROUP BY subject_id, hadm_id, stay_id, column_name
HAVING old_value IS NULL OR new_value IS NULL OR abs(old_value - new_value) > 1e-6
