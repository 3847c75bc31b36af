-- uses: respiratory_indices
SELECT subject_id, hadm_id, stay_id, rsb FROM respiratory_indices
