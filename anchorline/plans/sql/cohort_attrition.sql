-- What is left after each selection rule.
-- uses: extubation_cohort
WITH remaining AS (
    SELECT 1 AS step, subject_id, hadm_id FROM procedureevents WHERE itemid = 227194
    UNION ALL SELECT 2, subject_id, hadm_id FROM extubation_cohort
    UNION ALL SELECT 3, subject_id, hadm_id FROM extubation_cohort WHERE ext_num = 1
    UNION ALL SELECT 4, subject_id, hadm_id FROM extubation_cohort WHERE excluded = 0
), counted AS (
    SELECT step, step_name, count(hadm_id) AS row_count, count(DISTINCT hadm_id) AS admission_count,
        count(DISTINCT subject_id) AS patient_count
    FROM (VALUES (1, 'charted'), (2, 'distinct'), (3, 'first'), (4, 'included')) AS steps(step, step_name)
    LEFT JOIN remaining USING (step)
    GROUP BY ALL
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY step) - row_count, 0) AS removed FROM counted
