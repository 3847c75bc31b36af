-- The four hours before every planned extubation.
-- uses: planned_extubations
SELECT subject_id, hadm_id, stay_id, t AS extubate_time, w.* FROM planned_extubations e, LATERAL (
    SELECT count(*) AS readings, avg(heart_rate) AS heart_rate, avg(resp_rate) AS resp_rate, avg(spo2) AS spo2,
        avg(ifnull(mbp, mbp_ni)) AS mbp
    FROM vital_signs v WHERE v.subject_id = e.subject_id AND charttime >= t - INTERVAL 4 HOUR AND charttime < t
) w
