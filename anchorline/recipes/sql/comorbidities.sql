-- uses: baseline_attributes
SELECT subject_id, hadm_id, stay_id, hypertension, dm, copd, chf, mi, ckd, leu, st, ca, ld, charlson
FROM baseline_attributes
