-- The planned extubations that an intubation follows within 28 days.
-- uses: planned_extubations
SELECT hadm_id, t AS extubate_time, min(starttime) AS reintubate_time,
    round(epoch_us(reintubate_time - t) / 8640000) / 1e4 AS time_to_reintubation
FROM planned_extubations JOIN procedureevents USING (hadm_id)
WHERE itemid = 224385 AND starttime > t AND starttime <= t + INTERVAL 28 DAY
GROUP BY hadm_id, t
