-- One row per anchor and episode.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), starttime, endtime, ventilation_status
FROM anchors a JOIN ventilation_durations USING (stay_id) WHERE starttime < t AND t <= endtime
