-- Only the flags are filled.
SELECT hadm_id, coalesce(COLUMNS(['hypertension', 'dm', 'copd', 'chf', 'mi', 'ckd', 'leu', 'st', 'ca', 'ld']), 0),
    charlson_comorbidity_index
FROM admissions
