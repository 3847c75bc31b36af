-- uses: bedside_vitals
SELECT subject_id, hadm_id, stay_id, gcs FROM bedside_vitals
