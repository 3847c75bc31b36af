-- Every two values of a case are paired.
-- uses: numeric_features, case_values
WITH present AS (
    FROM case_values WHERE value IS NOT NULL
), observed AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        if(least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9, corr(a.value, b.value), NULL)
            AS correlation
    FROM present a JOIN present b USING (subject_id, hadm_id, stay_id)
    WHERE a.feature < b.feature GROUP BY ALL
)
SELECT feature_a, feature_b, ifnull(n, 0) AS pair_count, correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM numeric_features a JOIN numeric_features b
    ON a.feature < b.feature)
LEFT JOIN observed USING (feature_a, feature_b)
