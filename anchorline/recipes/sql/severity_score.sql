-- uses: baseline_attributes
SELECT subject_id, hadm_id, stay_id, sapsii FROM baseline_attributes
