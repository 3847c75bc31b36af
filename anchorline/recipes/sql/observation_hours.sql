-- uses: baseline_attributes
SELECT subject_id, hadm_id, stay_id, io_time FROM baseline_attributes
