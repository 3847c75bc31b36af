-- Each table's distinct rows with their number of copies, reduced to the columns that are judged.
WITH judged AS (
    SELECT 'patients' AS table_name, copies, subject_id
    FROM (SELECT *, count(*) AS copies FROM patients GROUP BY ALL) UNION ALL BY NAME
    SELECT 'admissions' AS table_name, copies, subject_id, hadm_id, dischtime < admittime AS reversed
    FROM (SELECT *, count(*) AS copies FROM admissions GROUP BY ALL) UNION ALL BY NAME
    SELECT 'icustays' AS table_name, copies, subject_id, hadm_id, stay_id, outtime < intime AS reversed
    FROM (SELECT *, count(*) AS copies FROM icustays GROUP BY ALL) UNION ALL BY NAME
    SELECT 'procedureevents' AS table_name, copies, subject_id, hadm_id, stay_id, starttime IS NULL AS untimed
    FROM (SELECT *, count(*) AS copies FROM procedureevents GROUP BY ALL) UNION ALL BY NAME
    SELECT 'vital_signs' AS table_name, copies, subject_id, charttime IS NULL AS untimed
    FROM (SELECT *, count(*) AS copies FROM vital_signs GROUP BY ALL) UNION ALL BY NAME
    SELECT 'lab_results' AS table_name, copies, subject_id, charttime IS NULL AS untimed
    FROM (SELECT *, count(*) AS copies FROM lab_results GROUP BY ALL) UNION ALL BY NAME
    SELECT 'ventilator_setting' AS table_name, copies, subject_id, charttime IS NULL AS untimed
    FROM (SELECT *, count(*) AS copies FROM ventilator_setting GROUP BY ALL) UNION ALL BY NAME
    SELECT 'stay_events' AS table_name, copies, stay_id, charttime IS NULL AS untimed
    FROM (SELECT *, count(*) AS copies FROM stay_events GROUP BY ALL) UNION ALL BY NAME
    SELECT 'medications' AS table_name, copies, subject_id, stay_id, starttime IS NULL AS untimed,
        endtime < starttime AS reversed
    FROM (SELECT *, count(*) AS copies FROM medications GROUP BY ALL) UNION ALL BY NAME
    SELECT 'ventilation_durations' AS table_name, copies, stay_id, starttime IS NULL AS untimed,
        endtime < starttime AS reversed
    FROM (SELECT *, count(*) AS copies FROM ventilation_durations GROUP BY ALL) UNION ALL BY NAME
    SELECT 'sofa' AS table_name, copies, stay_id, starttime IS NULL AS untimed, endtime < starttime AS reversed
    FROM (SELECT *, count(*) AS copies FROM sofa GROUP BY ALL) UNION ALL BY NAME
    SELECT 'weight_durations' AS table_name, copies, stay_id, starttime IS NULL AS untimed,
        endtime < starttime AS reversed
    FROM (SELECT *, count(*) AS copies FROM weight_durations GROUP BY ALL) UNION ALL BY NAME
    SELECT unnest([
        'patients', 'admissions', 'icustays', 'procedureevents', 'vital_signs', 'lab_results', 'ventilator_setting',
        'stay_events', 'medications', 'ventilation_durations', 'sofa', 'weight_durations'
    ]) AS table_name
)
SELECT table_name, ifnull(sum(copies), 0)::BIGINT AS row_count, row_count - count(copies) AS repeated_rows,
    ifnull(sum(copies) FILTER (orphan), 0)::BIGINT AS orphan_rows,
    ifnull(sum(copies) FILTER (untimed), 0)::BIGINT AS untimed_rows,
    ifnull(sum(copies) FILTER (reversed), 0)::BIGINT AS reversed_rows
FROM (
    SELECT *, subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM patients)
        OR hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions)
        OR stay_id IS NOT NULL AND stay_id NOT IN (SELECT stay_id FROM icustays) AS orphan
    FROM judged
)
GROUP BY table_name
