-- Each anchor with its outcomes, and whether one of the three bad ones came within 48 hours.
-- uses: anchor_outcomes
SELECT *, (len(list_filter([reintubate_time, niv_time, deathtime], lambda x: x BETWEEN t
    AND t + INTERVAL 48 HOUR)) > 0)::INT AS failed
FROM anchor_outcomes
