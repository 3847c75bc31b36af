-- A course opens at a start that no earlier episode reaches. Each episode belongs to the last opening up to its start.
WITH usable AS (
    FROM ventilation_durations WHERE ventilation_status IS NOT NULL AND starttime < endtime
), openings AS (
    SELECT DISTINCT stay_id, ventilation_status, starttime AS course_start FROM usable e
    WHERE NOT EXISTS (
        FROM usable o WHERE o.stay_id = e.stay_id AND o.ventilation_status = e.ventilation_status
            AND o.starttime < e.starttime AND o.endtime >= e.starttime
    )
)
SELECT o.*, max(endtime) AS course_end, count(*) AS episode_count,
    epoch_us(course_end - course_start) / 36e8 AS course_hours,
    sum(epoch_us(endtime - starttime)) / 36e8 AS charted_hours
FROM usable e
ASOF JOIN openings o ON o.stay_id = e.stay_id AND o.ventilation_status = e.ventilation_status
    AND e.starttime >= o.course_start
GROUP BY o.stay_id, o.ventilation_status, course_start
