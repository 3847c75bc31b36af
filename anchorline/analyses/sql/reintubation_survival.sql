-- The product-limit estimate, with each risk set counted on its own.
-- uses: follow_up, breathing_trials
WITH cases AS (
    SELECT sbt_24h, duration, event, ceil(duration / 864e8) AS last_day FROM follow_up NATURAL JOIN breathing_trials
), factors AS (
    SELECT *, 1 - events / (SELECT count(*) FROM cases c WHERE c.sbt_24h = e.sbt_24h AND c.duration >= e.duration)
        AS factor
    FROM (SELECT sbt_24h, duration, last_day, count(*) AS events FROM cases WHERE event = 1 GROUP BY ALL) e
), days AS (
    SELECT sbt_24h, day_num, count(*) FILTER (last_day >= day_num) AS at_risk,
        count(*) FILTER (last_day = day_num AND event = 1) AS event_count,
        count(*) FILTER (last_day = day_num AND event = 0) AS censored_count
    FROM (SELECT *, unnest(range(1, 29))::INT AS day_num FROM cases) GROUP BY ALL
)
SELECT *, (SELECT ifnull(product(factor), 1) FROM factors f WHERE f.sbt_24h = d.sbt_24h AND last_day <= day_num)
    AS survival
FROM days d
