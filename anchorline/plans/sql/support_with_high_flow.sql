-- Non-invasive ventilation or high-flow oxygen after extubation, pooled by admission.
-- uses: anchors
WITH pooled AS (
    SELECT hadm_id, min(starttime) AS support_time,
        sum(epoch_us(endtime) - epoch_us(starttime)) / 864e8 AS support_duration,
        list(starttime) FILTER (ventilation_status = 'NonInvasiveVent') AS niv_starts
    FROM anchors JOIN ventilation_durations USING (stay_id)
    WHERE ventilation_status IN ('NonInvasiveVent', 'HighFlow') AND starttime >= t
    GROUP BY hadm_id
)
SELECT subject_id, hadm_id, stay_id, support_time, round(epoch_us(support_time - t) / 8640000) / 1e4 AS time_to_support,
    support_duration,
    (support_time IS NOT NULL AND list_contains(niv_starts, support_time) IS NOT TRUE)::INT AS high_flow_first
FROM anchors LEFT JOIN pooled USING (hadm_id)
