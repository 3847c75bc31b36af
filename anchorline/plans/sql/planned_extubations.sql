-- Each planned extubation once, at time t, and whether any copy of it was charted within a day.
SELECT subject_id, hadm_id, stay_id, starttime AS t,
    coalesce(bool_or(storetime <= starttime + INTERVAL 24 HOUR), false) AS on_time
FROM procedureevents
WHERE itemid = 227194
GROUP BY ALL
