-- Each case counts in five groups and at three horizons.
-- uses: anchor_outcomes, baseline_attributes
WITH grouped AS (
    FROM (SELECT *, 'all' AS "all" FROM anchor_outcomes NATURAL JOIN baseline_attributes)
    UNPIVOT INCLUDE NULLS (label FOR dimension IN ("all", gender, anchor_year_group, admission_type, ethnicity))
), judged AS (
    SELECT *, reintubate_time BETWEEN t AND t + to_days(horizon_days) AS reintubated,
        niv_time BETWEEN t AND t + to_days(horizon_days) AS supported,
        deathtime BETWEEN t AND t + to_days(horizon_days) AS died
    FROM (SELECT *, unnest([2, 7, 28]) AS horizon_days FROM grouped)
)
SELECT dimension, ifnull(label, '(missing)') AS category, horizon_days, count(*) AS case_count,
    count(*) FILTER (reintubated) AS reintubation_count, count(*) FILTER (supported) AS niv_count,
    count(*) FILTER (died) AS death_count, count(*) FILTER (reintubated OR supported OR died) AS failure_count,
    failure_count / case_count AS failure_rate
FROM judged GROUP BY dimension, category, horizon_days
