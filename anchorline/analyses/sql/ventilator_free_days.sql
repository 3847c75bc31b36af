-- Each episode adds the part of the 28 days that reaches beyond the episodes begun before it.
-- uses: anchors
WITH stays AS (
    SELECT *, stay_id AS counted FROM anchors
    UNION SELECT a.*, s.stay_id FROM anchors a JOIN icustays s USING (hadm_id)
), pieces AS (
    SELECT s.* EXCLUDE (counted), least(endtime, t + INTERVAL 28 DAY) AS piece_end,
        greatest(starttime, t, max(endtime) OVER (
            PARTITION BY subject_id, hadm_id, s.stay_id
            ORDER BY starttime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS piece_start
    FROM stays s JOIN ventilation_durations v ON v.stay_id = counted
    WHERE ventilation_status = 'InvasiveVent' AND starttime < endtime
), covered AS (
    SELECT subject_id, hadm_id, stay_id, t, sum(greatest(epoch_us(piece_end - piece_start), 0)) / 864e8
        AS ventilated_days
    FROM anchors NATURAL LEFT JOIN pieces GROUP BY ALL
)
SELECT c.* EXCLUDE (t), ((deathtime <= t + INTERVAL 28 DAY) IS TRUE)::INT AS died,
    (1 - died) * (28 - ventilated_days) AS free_days
FROM covered c LEFT JOIN admissions USING (hadm_id)
