-- The included extubations, with the number of times at which their admission has one.
-- uses: extubation_cohort
SELECT subject_id, hadm_id, stay_id, extubate_time, age,
    count(DISTINCT extubate_time) OVER (PARTITION BY hadm_id) AS extubation_count
FROM extubation_cohort QUALIFY excluded = 0
