-- Either technique counts.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), w.* FROM anchors a, LATERAL (
    SELECT (count(*) > 0)::INT AS tracheostomy
    FROM procedureevents p WHERE p.hadm_id = a.hadm_id AND itemid IN (225448, 226237)
        AND starttime > t AND starttime <= t + INTERVAL 28 DAY
) w
