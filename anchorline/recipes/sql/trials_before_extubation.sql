-- One row per anchor. Of trials at the same time, a passed one counts as the last.
-- uses: anchors, stored_trials
SELECT a.subject_id, a.hadm_id, a.stay_id, t AS extubate_time, count(charttime) AS trials,
    min(charttime) AS first_trial_time, max(charttime) AS last_trial_time,
    last(success ORDER BY charttime, success) AS last_success
FROM anchors a LEFT JOIN stored_trials s ON s.stay_id = a.stay_id AND charttime < t
GROUP BY ALL
