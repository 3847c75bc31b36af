-- Each patient and day once.
SELECT DISTINCT subject_id, charttime::DATE AS chart_date
FROM (FROM vital_signs UNION ALL BY NAME FROM ventilator_setting UNION ALL BY NAME FROM lab_results)
WHERE charttime IS NOT NULL
