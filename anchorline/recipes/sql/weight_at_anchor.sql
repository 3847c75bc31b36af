-- Every weight valid at each anchor.
-- uses: anchors
SELECT a.* EXCLUDE (t), weight
FROM anchors a LEFT JOIN weight_durations w ON w.stay_id = a.stay_id AND starttime < t AND t <= endtime
