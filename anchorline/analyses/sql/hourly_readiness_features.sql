-- Every ventilated clock hour looks back at the raw readings.
WITH hours AS (
    SELECT DISTINCT stay_id, anchor_time, subject_id FROM (
        SELECT stay_id, unnest(
            generate_series(date_trunc('hour', starttime) + INTERVAL 1 HOUR, endtime, INTERVAL 1 HOUR)
        ) AS anchor_time
        FROM ventilation_durations WHERE ventilation_status = 'InvasiveVent'
    ) LEFT JOIN icustays USING (stay_id)
)
SELECT * EXCLUDE (urine), 1000 * resp_rate / tidal_volume AS rsb, ifnull(urine, 0) AS urine_output
FROM hours h, LATERAL (
    SELECT avg(heart_rate) AS heart_rate, avg(resp_rate) AS resp_rate, avg(spo2) AS spo2, min(gcs) AS gcs
    FROM vital_signs v
    WHERE v.subject_id = h.subject_id AND charttime >= anchor_time - INTERVAL 4 HOUR AND charttime < anchor_time
), LATERAL (
    SELECT avg(peep) AS peep, avg(tidal_volume_observed) FILTER (tidal_volume_observed BETWEEN 100 AND 1000)
        AS tidal_volume
    FROM ventilator_setting v
    WHERE v.subject_id = h.subject_id AND charttime >= anchor_time - INTERVAL 4 HOUR AND charttime < anchor_time
), LATERAL (
    SELECT sum(amount) AS urine FROM stay_events e
    WHERE e.stay_id = h.stay_id AND kind = 'urine_output'
        AND charttime >= anchor_time - INTERVAL 24 HOUR AND charttime < anchor_time
)
