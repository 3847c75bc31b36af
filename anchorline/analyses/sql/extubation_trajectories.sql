-- The mean over anchors of each anchor's hourly mean.
-- uses: anchor_failures
WITH hourly AS (
    SELECT subject_id, hadm_id, stay_id, failed, floor(epoch_us(charttime - t) / 36e8)::INT AS hour_offset, measure,
        avg(value) AS own_mean
    FROM anchor_failures JOIN (FROM vital_signs UNPIVOT (value FOR measure IN (heart_rate, resp_rate, spo2)))
        USING (subject_id)
    WHERE charttime >= t - INTERVAL 24 HOUR AND charttime < t + INTERVAL 48 HOUR
    GROUP BY ALL
)
SELECT failed, hour_offset, measure, count(*) AS anchor_count, avg(own_mean) AS mean_value FROM hourly GROUP BY ALL
