-- Planned and unplanned extubations alike, each with the four hours before and the 28 days after it.
WITH extubations AS (
    SELECT *, rank() OVER (PARTITION BY hadm_id ORDER BY extubate_time) AS attempt FROM (
        SELECT subject_id, hadm_id, stay_id, starttime AS extubate_time, max(itemid <> 227194)::INT AS unplanned
        FROM procedureevents WHERE itemid IN (225468, 225477, 227194) GROUP BY ALL
    )
)
SELECT *, round(epoch_us(reintubate_time - extubate_time) / 8640000) / 1e4 AS time_to_reintubation
FROM extubations e, LATERAL (
    SELECT avg(heart_rate) AS heart_rate, avg(resp_rate) AS resp_rate, avg(spo2) AS spo2, min(gcs) AS gcs
    FROM vital_signs v
    WHERE v.subject_id = e.subject_id AND charttime >= extubate_time - INTERVAL 4 HOUR AND charttime < extubate_time
), LATERAL (
    SELECT min(starttime) AS reintubate_time FROM procedureevents p
    WHERE p.hadm_id = e.hadm_id AND itemid = 224385
        AND starttime > extubate_time AND starttime <= extubate_time + INTERVAL 28 DAY
)
