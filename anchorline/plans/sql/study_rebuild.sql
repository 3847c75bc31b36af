-- The size of each of the four study tables.
-- uses: airway_events, extubation_cohort, outcome_labels, feature_matrix
WITH stored AS (
    SELECT 1 AS stage, hadm_id, stay_id FROM airway_events
    UNION ALL SELECT 2, hadm_id, stay_id FROM extubation_cohort
    UNION ALL SELECT 3, hadm_id, stay_id FROM outcome_labels
    UNION ALL SELECT 4, hadm_id, stay_id FROM feature_matrix
)
SELECT stage, table_name, column_count, count(hadm_id) AS row_count, count(DISTINCT hadm_id) AS admission_count,
    count(DISTINCT stay_id) AS stay_count
FROM (VALUES (1, 'airway_events', 5), (2, 'extubation_cohort', 9), (3, 'outcome_labels', 11),
    (4, 'feature_matrix', 121))
    AS stages(stage, table_name, column_count)
LEFT JOIN stored USING (stage)
GROUP BY ALL
