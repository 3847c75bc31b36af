-- The bedside features over all readings, and how many of those were late.
-- uses: anchors, bedside_vitals
WITH counted AS (
    SELECT a.* EXCLUDE (t), w.* FROM anchors a, LATERAL (
        SELECT count(*) AS readings,
            count(*) FILTER (storetime IS NULL OR storetime > charttime + INTERVAL 24 HOUR) AS late_readings
        FROM vital_signs v WHERE v.subject_id = a.subject_id AND charttime >= t - INTERVAL 4 HOUR AND charttime < t
    ) w
)
FROM counted NATURAL JOIN bedside_vitals
