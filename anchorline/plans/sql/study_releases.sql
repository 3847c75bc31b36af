-- The size of each table in three releases, and the rows that each has more or fewer of than the one before.
WITH released AS (
    SELECT 1 AS release_num, * FROM (WITH freeze_end AS (SELECT TIMESTAMP '2023-01-01') FROM ({{frozen_study_rows}}))
    UNION ALL SELECT 2, * FROM (WITH freeze_end AS (SELECT TIMESTAMP '2024-01-01') FROM ({{frozen_study_rows}}))
    UNION ALL SELECT 3, * FROM ({{study_rows}})
), current AS (
    SELECT release_num, table_name, exact FROM released
), previous AS (
    SELECT release_num + 1 AS release_num, table_name, exact FROM released
), events AS (
    SELECT *, 'row' AS what FROM released
    UNION ALL BY NAME SELECT *, 'added' AS what FROM (FROM current EXCEPT ALL FROM previous)
    UNION ALL BY NAME SELECT *, 'removed' AS what FROM (FROM previous EXCEPT ALL FROM current)
)
SELECT release_num, table_name, count(*) FILTER (what = 'row') AS row_count, count(DISTINCT hadm_id) AS admission_count,
    ifnull(sum(nulls), 0)::BIGINT AS null_count, count(*) FILTER (what = 'added') AS added_rows,
    count(*) FILTER (what = 'removed') AS removed_rows
FROM (
    SELECT release_num, unnest(['airway_events', 'extubation_cohort', 'outcome_labels', 'feature_matrix']) AS table_name
    FROM (VALUES (1), (2), (3)) AS releases(release_num)
)
LEFT JOIN events USING (release_num, table_name)
GROUP BY ALL
