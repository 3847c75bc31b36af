-- Admissions at the same time share a number.
SELECT subject_id, hadm_id, admittime, rank() OVER (PARTITION BY subject_id ORDER BY admittime) AS admission_num
FROM admissions
