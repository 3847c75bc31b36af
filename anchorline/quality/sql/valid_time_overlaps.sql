-- Overlapping pairs are counted one by one, and the depth is counted anew at every bound.
WITH usable AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM (
        SELECT 'sofa' AS table_name, stay_id, starttime, endtime FROM sofa
        UNION ALL SELECT 'weight_durations', stay_id, starttime, endtime FROM weight_durations
    ) WHERE starttime < endtime
), pairs AS (
    SELECT table_name, stay_id, count(*) AS overlapping_pairs
    FROM usable a JOIN usable b USING (table_name, stay_id)
    WHERE a.id < b.id AND a.starttime < b.endtime AND b.starttime < a.endtime
    GROUP BY ALL
), stretches AS (
    SELECT *, lag(bound) OVER (PARTITION BY table_name, stay_id ORDER BY bound) AS previous
    FROM (SELECT DISTINCT table_name, stay_id, unnest([starttime, endtime]) AS bound FROM usable NATURAL JOIN pairs)
), depths AS (
    SELECT table_name, stay_id, bound, previous, count(*) AS depth
    FROM stretches JOIN usable USING (table_name, stay_id)
    WHERE starttime < bound AND bound <= endtime
    GROUP BY ALL
)
FROM (SELECT table_name, stay_id, count(*) AS interval_count FROM usable GROUP BY ALL)
NATURAL JOIN pairs
NATURAL JOIN (
    SELECT table_name, stay_id, max(depth) AS max_depth, sum(epoch_us(bound - previous)) / 36e8 AS overlap_hours
    FROM depths WHERE depth > 1 GROUP BY ALL
)
