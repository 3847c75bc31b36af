-- One row per anchor and event.
-- uses: anchors, airway_events
SELECT a.* RENAME (t AS extubate_time), charttime, procedure
FROM anchors a JOIN airway_events USING (hadm_id) WHERE charttime > t AND charttime <= t + INTERVAL 28 DAY
