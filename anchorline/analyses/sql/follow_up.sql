-- The microseconds that each anchor was followed for, if any, and whether a reintubation ended them.
-- uses: anchor_outcomes
SELECT subject_id, hadm_id, stay_id, epoch_us(ending - t) AS duration,
    ((reintubate_time = ending) IS TRUE)::INT AS event
FROM (SELECT *, least(reintubate_time, deathtime, dischtime, t + INTERVAL 28 DAY) AS ending FROM anchor_outcomes)
WHERE ending > t
