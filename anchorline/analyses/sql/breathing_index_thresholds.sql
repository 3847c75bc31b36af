-- Every cutoff is tried on every case.
-- uses: anchor_failures, respiratory_indices
WITH scores AS (
    SELECT failed = 1 AS bad, floor(round(rsb, 6))::BIGINT AS score
    FROM anchor_failures NATURAL JOIN respiratory_indices WHERE rsb IS NOT NULL
), tried AS (
    SELECT cutoff, count(*) FILTER (bad AND score >= cutoff) AS true_pos,
        count(*) FILTER (NOT bad AND score >= cutoff) AS false_pos,
        count(*) FILTER (bad AND score < cutoff) AS false_neg, count(*) FILTER (NOT bad AND score < cutoff) AS true_neg,
        true_pos / nullif(true_pos + false_neg, 0) AS sensitivity,
        true_neg / nullif(true_neg + false_pos, 0) AS specificity
    FROM (SELECT DISTINCT score AS cutoff FROM scores), scores GROUP BY cutoff
)
SELECT *, (sensitivity + specificity IS NOT NULL AND 1 = row_number() OVER (
    ORDER BY true_pos * (true_neg + false_pos) + true_neg * (true_pos + false_neg) DESC, cutoff
))::INT AS best
FROM tried
