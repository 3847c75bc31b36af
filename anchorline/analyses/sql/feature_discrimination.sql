-- The Mann-Whitney statistic from mid-ranks.
-- uses: numeric_features, case_values
WITH ranked AS (
    SELECT feature, failed,
        rank() OVER (PARTITION BY feature ORDER BY score) + (count(*) OVER (PARTITION BY feature, score) - 1) / 2
            AS mid_rank
    FROM (SELECT *, round(value, 6) AS score FROM case_values WHERE value IS NOT NULL)
)
SELECT feature, count(*) FILTER (failed = 1) AS failed_count, count(*) FILTER (failed = 0) AS other_count,
    (sum(mid_rank * failed) - failed_count * (failed_count + 1) / 2) / nullif(failed_count * other_count, 0) AS auc
FROM numeric_features LEFT JOIN ranked USING (feature) GROUP BY feature
