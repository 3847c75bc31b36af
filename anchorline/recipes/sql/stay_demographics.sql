-- Stays of unknown patients and admissions are kept.
SELECT s.subject_id, hadm_id, stay_id, gender, age, admission_type
FROM icustays s LEFT JOIN patients USING (subject_id) LEFT JOIN admissions USING (hadm_id)
