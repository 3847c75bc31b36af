-- Each intubation looks up its own ending.
WITH endings AS (
    SELECT hadm_id, starttime AS end_time, min(itemid) AS end_itemid FROM procedureevents
    WHERE itemid IN (225448, 225468, 225477, 226237, 227194) GROUP BY ALL
), spells AS (
    SELECT i.hadm_id, min(starttime) AS intubate_time, count(*) AS intubation_count, end_time, end_itemid
    FROM (SELECT DISTINCT hadm_id, starttime FROM procedureevents WHERE itemid = 224385) i
    ASOF LEFT JOIN endings e ON e.hadm_id = i.hadm_id AND starttime < end_time
    GROUP BY ALL
)
SELECT hadm_id, row_number() OVER (PARTITION BY hadm_id ORDER BY intubate_time) AS spell_num, * EXCLUDE (hadm_id),
    epoch_us(end_time - intubate_time) / 36e8 AS spell_hours
FROM spells
