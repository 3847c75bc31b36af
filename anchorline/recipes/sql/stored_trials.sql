-- The trials with a result.
SELECT stay_id, charttime, success FROM stay_events WHERE kind = 'sbt' AND success IS NOT NULL
