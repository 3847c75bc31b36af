-- The earliest weight, and of several the lowest.
SELECT DISTINCT ON (stay_id) stay_id, starttime, weight FROM weight_durations WHERE weight > 0
ORDER BY starttime NULLS LAST, weight
