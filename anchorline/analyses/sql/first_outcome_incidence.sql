-- Each anchor's state on each day.
-- uses: anchor_outcomes
WITH candidates AS (
    SELECT subject_id, hadm_id, stay_id, t, unnest([deathtime, reintubate_time, niv_time, dischtime]) AS happened,
        unnest(['death', 'reintubation', 'niv', 'discharge']) AS first_outcome, unnest([1, 2, 3, 4]) AS place
    FROM anchor_outcomes
), firsts AS (
    FROM candidates WHERE happened >= t
    QUALIFY row_number() OVER (PARTITION BY subject_id, hadm_id, stay_id ORDER BY happened, place) = 1
), states AS (
    SELECT day_num, if(happened <= t + to_days(day_num), first_outcome, 'none') AS outcome, t
    FROM (SELECT *, unnest(range(1, 29))::INT AS day_num FROM anchor_outcomes NATURAL LEFT JOIN firsts)
)
SELECT day_num, outcome, count(t) AS anchor_count, count(t) / nullif((SELECT count(*) FROM anchor_outcomes), 0) AS share
FROM (SELECT range::INT AS day_num, unnest(['death', 'reintubation', 'niv', 'discharge', 'none']) AS outcome
    FROM range(1, 29))
LEFT JOIN states USING (day_num, outcome)
GROUP BY day_num, outcome
