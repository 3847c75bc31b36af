-- The rows in each anchor's window of each table, by when they were recorded.
-- uses: anchors
WITH charted AS (
    SELECT 'vital_signs' AS table_name, subject_id AS id, charttime, storetime FROM vital_signs
    UNION ALL SELECT 'lab_results', subject_id, charttime, storetime FROM lab_results
    UNION ALL SELECT 'ventilator_setting', subject_id, charttime, storetime FROM ventilator_setting
    UNION ALL SELECT 'stay_events', stay_id, charttime, storetime FROM stay_events
), windows AS (
    SELECT *, unnest(['vital_signs', 'lab_results', 'ventilator_setting']) AS table_name, subject_id AS id,
        t - INTERVAL 4 HOUR AS opening
    FROM anchors
    UNION ALL SELECT *, 'stay_events', stay_id, t - INTERVAL 24 HOUR FROM anchors
)
SELECT subject_id, hadm_id, stay_id, w.table_name, count(charttime) AS window_rows,
    count(*) FILTER (storetime < t) AS known_rows, count(*) FILTER (storetime >= t) AS late_rows,
    count(charttime) - count(storetime) AS undated_rows, max(storetime) AS complete_time
FROM windows w LEFT JOIN charted c ON c.table_name = w.table_name AND c.id = w.id AND charttime >= opening
    AND charttime < t
GROUP BY ALL
