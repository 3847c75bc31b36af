-- The stay's judged trials before each anchor.
-- uses: anchors
WITH trials AS (
    SELECT subject_id, hadm_id, stay_id, success::BIGINT AS success, epoch_us(t - charttime) / 36e8 AS hours_ago
    FROM anchors JOIN stay_events USING (stay_id)
    WHERE kind = 'sbt' AND success IS NOT NULL AND charttime < t
)
SELECT subject_id, hadm_id, stay_id, ifnull(sum(success), 0)::BIGINT AS sbt_success_times,
    count(success) - sbt_success_times AS sbt_failure_times,
    max(if(hours_ago <= 24, success, 0))::INT AS sbt_24h,
    max(if(hours_ago <= 12, success, 0))::INT AS sbt_12h,
    max(if(hours_ago <= 4, success, 0))::INT AS sbt_4h
FROM anchors NATURAL LEFT JOIN trials
GROUP BY subject_id, hadm_id, stay_id
