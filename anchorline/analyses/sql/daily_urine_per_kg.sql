-- Each urine reading looks up its own weight.
WITH weighed AS (
    SELECT stay_id, charttime::DATE AS chart_date, amount, (
        SELECT weight FROM weight_durations w
        WHERE w.stay_id = e.stay_id AND weight > 0 AND starttime < charttime AND charttime <= endtime
        ORDER BY starttime DESC, weight LIMIT 1
    ) AS weight
    FROM stay_events e WHERE kind = 'urine_output' AND charttime IS NOT NULL AND amount IS NOT NULL
)
SELECT stay_id, chart_date, count(*) AS readings, count(*) - count(weight) AS unweighed, sum(amount) AS urine_ml,
    sum(amount / weight) AS ml_per_kg
FROM weighed GROUP BY ALL
