-- The labels from all procedures, compared with those from the procedures charted on time.
-- uses: planned_extubations, anchor_outcomes
WITH old_anchors AS (
    SELECT subject_id, hadm_id, stay_id, t FROM planned_extubations
    WHERE on_time AND hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE age < 18)
    QUALIFY t = min(t) OVER (PARTITION BY hadm_id)
), old_labels AS (
    SELECT subject_id, hadm_id, stay_id, t AS old_t, (
        SELECT min(starttime) FROM procedureevents p
        WHERE p.hadm_id = a.hadm_id AND itemid = 224385 AND storetime <= starttime + INTERVAL 24 HOUR
            AND starttime > a.t AND starttime <= a.t + INTERVAL 28 DAY
    ) AS old_reintubation, (
        SELECT min(starttime) FROM old_anchors peer JOIN ventilation_durations USING (stay_id)
        WHERE peer.hadm_id = a.hadm_id AND ventilation_status = 'NonInvasiveVent' AND starttime >= peer.t
    ) AS old_niv
    FROM old_anchors a
)
SELECT subject_id, hadm_id, stay_id, CASE
    WHEN old_t IS NULL THEN 'inserted'
    WHEN t IS NULL THEN 'deleted'
    WHEN old_t <> t OR old_reintubation IS DISTINCT FROM reintubate_time OR old_niv IS DISTINCT
    FROM niv_time THEN 'updated'
    ELSE 'unchanged'
END AS change, t AS extubate_time, anchor_outcomes.* EXCLUDE (subject_id, hadm_id, stay_id, t)
FROM anchor_outcomes FULL JOIN old_labels USING (subject_id, hadm_id, stay_id)
