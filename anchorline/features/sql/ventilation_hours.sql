-- The stay's invasive episodes begun before each anchor, cut there.
-- uses: anchors
SELECT a.* EXCLUDE (t), sum(epoch_us(if(endtime < t, endtime, t) - starttime)) / 36e8 AS vent_duration
FROM anchors a
LEFT JOIN (FROM ventilation_durations WHERE ventilation_status = 'InvasiveVent') v
    ON v.stay_id = a.stay_id AND starttime < t
GROUP BY ALL
