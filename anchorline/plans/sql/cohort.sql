-- The same rows as the stored cohort.
-- uses: extubation_cohort
SELECT * FROM extubation_cohort
