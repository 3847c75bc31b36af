-- uses: respiratory_indices
SELECT subject_id, hadm_id, stay_id, spo2fio2ratio, rox_index FROM respiratory_indices
