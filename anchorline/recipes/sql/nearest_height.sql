-- The height charted nearest each anchor.
-- uses: anchors
SELECT a.* EXCLUDE (t), (
    SELECT height FROM vital_signs v WHERE v.subject_id = a.subject_id AND height IS NOT NULL
    ORDER BY abs(epoch_us(charttime) - epoch_us(t)) NULLS LAST, charttime, height LIMIT 1
) AS height
FROM anchors a
