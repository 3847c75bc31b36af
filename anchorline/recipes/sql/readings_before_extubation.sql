-- One row per anchor and reading.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), v.* EXCLUDE (subject_id)
FROM anchors a JOIN vital_signs v USING (subject_id) WHERE charttime >= t - INTERVAL 4 HOUR AND charttime < t
