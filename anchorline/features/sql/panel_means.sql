-- For each anchor and panel, the four-hour mean of every measure. Only arterial samples count as blood gas.
-- uses: anchors
WITH usable AS (
    SELECT * REPLACE (ifnull(fio2_chartevents, fio2) AS fio2) FROM lab_results
    WHERE panel <> 'bg' OR specimen_pred IN ('ART.', 'ART')
), matched AS (
    SELECT a.* EXCLUDE (t), r.* EXCLUDE (subject_id, charttime, storetime, panel, specimen_pred, comments)
    FROM (SELECT *, unnest(['chemistry', 'coagulation', 'complete_blood_count', 'enzyme', 'lab_other', 'bg']) AS panel
        FROM anchors) a
    LEFT JOIN usable r ON r.subject_id = a.subject_id AND r.panel = a.panel AND charttime >= t - INTERVAL 4 HOUR
        AND charttime < t
)
SELECT subject_id, hadm_id, stay_id, panel, avg(COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id, panel)))
FROM matched GROUP BY subject_id, hadm_id, stay_id, panel
