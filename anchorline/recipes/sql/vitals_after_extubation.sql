-- A reading at the extubation itself does not count.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), w.* FROM anchors a, LATERAL (
    SELECT avg(heart_rate) AS heart_rate, avg(resp_rate) AS resp_rate, avg(ifnull(mbp, mbp_ni)) AS mbp,
        avg(spo2) AS spo2
    FROM vital_signs v WHERE v.subject_id = a.subject_id AND charttime > t AND charttime <= t + INTERVAL 4 HOUR
) w
