-- Each anchor with its outcomes. A ten-thousandth of a day is 8,640,000 microseconds.
-- uses: anchors
WITH pooled AS (
    SELECT hadm_id, min(starttime) AS niv_time, sum(epoch_us(endtime) - epoch_us(starttime)) / 864e8 AS niv_duration
    FROM anchors JOIN ventilation_durations USING (stay_id)
    WHERE ventilation_status = 'NonInvasiveVent' AND starttime >= t
    GROUP BY hadm_id
), timed AS (
    SELECT a.*, deathtime, dischtime, niv_time, niv_duration, (
        SELECT min(starttime) FROM procedureevents p
        WHERE p.hadm_id = a.hadm_id AND itemid = 224385 AND starttime > t AND starttime <= t + INTERVAL 28 DAY
    ) AS reintubate_time
    FROM anchors a LEFT JOIN admissions USING (hadm_id) LEFT JOIN pooled USING (hadm_id)
)
SELECT subject_id, hadm_id, stay_id, t,
    deathtime, round(epoch_us(deathtime - t) / 8640000) / 1e4 AS time_to_death,
    dischtime, round(epoch_us(dischtime - t) / 8640000) / 1e4 AS time_to_disch,
    reintubate_time, round(epoch_us(reintubate_time - t) / 8640000) / 1e4 AS time_to_reintubation,
    niv_time, niv_duration, round(epoch_us(niv_time - t) / 8640000) / 1e4 AS time_to_niv
FROM timed
