-- Counts and exact quartiles per feature.
-- uses: numeric_features, case_values
SELECT feature, count(value) AS present_count, count(t) - count(value) AS missing_count,
    missing_count / nullif(count(t), 0) AS missing_share, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM numeric_features LEFT JOIN case_values USING (feature) GROUP BY feature
