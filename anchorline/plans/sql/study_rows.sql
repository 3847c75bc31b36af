-- Every row of the four study tables: its values other than doubles as text, and its number of nulls.
-- uses: airway_events, extubation_cohort, outcome_labels, feature_matrix
WITH cells AS (
    SELECT 'airway_events' AS table_name, hadm_id, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts,
        [UNPACK(typeof(COLUMNS(*)))] AS types FROM airway_events
    UNION ALL SELECT 'extubation_cohort', hadm_id, [UNPACK(COLUMNS(*)::VARCHAR)], [UNPACK(typeof(COLUMNS(*)))]
    FROM extubation_cohort
    UNION ALL SELECT 'outcome_labels', hadm_id, [UNPACK(COLUMNS(*)::VARCHAR)], [UNPACK(typeof(COLUMNS(*)))]
    FROM outcome_labels
    UNION ALL SELECT 'feature_matrix', hadm_id, [UNPACK(COLUMNS(*)::VARCHAR)], [UNPACK(typeof(COLUMNS(*)))]
    FROM feature_matrix
)
SELECT table_name, hadm_id, [texts[i] FOR i IN range(1, len(texts) + 1) IF types[i] <> 'DOUBLE'] AS exact,
    len(texts) - list_count(texts) AS nulls
FROM cells
