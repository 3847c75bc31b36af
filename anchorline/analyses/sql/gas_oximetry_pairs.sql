-- Each arterial saturation with the best of all its patient's oximeter readings.
WITH samples AS (
    SELECT DISTINCT subject_id, charttime, so2 FROM lab_results
    WHERE panel = 'bg' AND specimen_pred IN ('ART.', 'ART') AND charttime IS NOT NULL AND so2 IS NOT NULL
), readings AS (
    SELECT subject_id, charttime AS reading_time, spo2 FROM vital_signs WHERE charttime IS NOT NULL AND spo2 IS NOT NULL
)
SELECT *, epoch_us(reading_time - charttime) / 6e7 AS gap_minutes, spo2 - so2 AS difference
FROM samples LEFT JOIN readings USING (subject_id)
QUALIFY row_number() OVER (PARTITION BY subject_id, charttime, so2 ORDER BY abs(gap_minutes), reading_time, spo2) = 1
