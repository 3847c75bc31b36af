-- How long ago dialysis last ran.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), w.* FROM anchors a, LATERAL (
    SELECT ((max(charttime) >= t - INTERVAL 7 DAY) IS TRUE)::INT AS crrt_7d,
        ((max(charttime) >= t - INTERVAL 3 DAY) IS TRUE)::INT AS crrt_3d,
        ((max(charttime) >= t - INTERVAL 4 HOUR) IS TRUE)::INT AS crrt_4h
    FROM stay_events e WHERE e.stay_id = a.stay_id AND kind = 'crrt' AND system_active = 1 AND charttime < t
) w
