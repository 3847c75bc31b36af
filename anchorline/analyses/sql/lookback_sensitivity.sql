-- Twelve summaries per anchor.
-- uses: anchors
WITH readings AS (
    FROM (SELECT subject_id, charttime, heart_rate, resp_rate, spo2, ifnull(mbp, mbp_ni) AS mbp FROM vital_signs)
    UNPIVOT (value FOR measure IN (heart_rate, resp_rate, spo2, mbp))
), wanted AS (
    SELECT *, unnest(['heart_rate', 'resp_rate', 'spo2', 'mbp']) AS measure
    FROM (SELECT *, unnest([4, 12, 24]) AS lookback_hours FROM anchors)
)
SELECT w.* EXCLUDE (t), count(value) AS readings, avg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value, stddev_samp(value) AS sd_value
FROM wanted w LEFT JOIN readings r
    ON r.subject_id = w.subject_id AND r.measure = w.measure AND charttime >= t - to_hours(lookback_hours)
        AND charttime < t
GROUP BY ALL
