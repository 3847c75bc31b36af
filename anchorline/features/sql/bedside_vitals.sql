-- The patient's bedside readings in the four hours before each anchor.
-- uses: anchors
SELECT a.* EXCLUDE (t), w.* FROM anchors a, LATERAL (
    SELECT avg(heart_rate) AS heart_rate, avg(resp_rate) AS resp_rate,
        avg(ifnull(mbp, mbp_ni)) AS mbp, avg(ifnull(sbp, sbp_ni)) AS sbp, avg(ifnull(dbp, dbp_ni)) AS dbp,
        avg(spo2) AS spo2, avg(temperature) AS temperature, avg(cvp) FILTER (cvp < 30) AS cvp, min(gcs) AS gcs
    FROM vital_signs v WHERE v.subject_id = a.subject_id AND charttime >= t - INTERVAL 4 HOUR AND charttime < t
) w
