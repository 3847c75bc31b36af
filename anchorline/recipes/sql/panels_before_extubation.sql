-- Panel names are compared exactly.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), w.* FROM anchors a, LATERAL (
    SELECT count(DISTINCT panel) AS panel_count
    FROM lab_results r WHERE r.subject_id = a.subject_id AND charttime >= t - INTERVAL 24 HOUR AND charttime < t
) w
