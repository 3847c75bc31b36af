-- uses: baseline_attributes
SELECT subject_id, hadm_id, stay_id, age, gender, anchor_year_group, admission_type, ethnicity FROM baseline_attributes
