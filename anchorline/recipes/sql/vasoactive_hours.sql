-- Each episode adds what reaches beyond the ones begun before it.
-- uses: anchors, vasoactive_episodes
WITH reached AS (
    SELECT *, max(endtime) OVER (
        PARTITION BY stay_id ORDER BY starttime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM vasoactive_episodes WHERE starttime < endtime
)
SELECT a.* RENAME (t AS extubate_time),
    sum(greatest(epoch_us(least(endtime, t) - greatest(starttime, reach)), 0)) FILTER (starttime < t) / 36e8
        AS vasoactive_hours
FROM anchors a LEFT JOIN reached USING (stay_id) GROUP BY ALL
