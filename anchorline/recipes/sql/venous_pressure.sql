-- uses: bedside_vitals
SELECT subject_id, hadm_id, stay_id, cvp FROM bedside_vitals
