-- Every set of scores valid at each anchor.
-- uses: anchors
SELECT a.* EXCLUDE (t), coalesce(COLUMNS('_24hours$'), 0)
FROM anchors a LEFT JOIN sofa s ON s.stay_id = a.stay_id AND starttime < t AND t <= endtime
