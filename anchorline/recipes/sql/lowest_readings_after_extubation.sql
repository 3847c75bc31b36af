-- The two minima may come from different readings.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), w.* FROM anchors a, LATERAL (
    SELECT min(spo2) AS spo2, min(gcs) AS gcs
    FROM vital_signs v WHERE v.subject_id = a.subject_id AND charttime > t AND charttime <= t + INTERVAL 48 HOUR
) w
