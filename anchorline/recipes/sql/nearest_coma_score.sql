-- Ties go to the earlier score, then the lower.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), charttime, gcs
FROM anchors a LEFT JOIN (FROM vital_signs WHERE gcs IS NOT NULL AND charttime IS NOT NULL) USING (subject_id)
QUALIFY row_number() OVER (
    PARTITION BY subject_id, hadm_id, stay_id ORDER BY abs(epoch_us(charttime - t)), charttime, gcs
) = 1
