-- Each airway event once.
-- uses: airway_events
SELECT DISTINCT * FROM airway_events
