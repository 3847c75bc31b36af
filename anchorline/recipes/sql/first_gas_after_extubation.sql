-- Null without a sample.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), w.* FROM anchors a, LATERAL (
    SELECT min(charttime) AS gas_time
    FROM lab_results r WHERE r.subject_id = a.subject_id AND panel = 'bg' AND specimen_pred IN ('ART.', 'ART')
        AND charttime > t AND charttime <= t + INTERVAL 48 HOUR
) w
