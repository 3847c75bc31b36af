-- Every quarter is compared with the baseline at every value of a feature.
-- uses: case_values, demographics, anchors
WITH texts AS (
    FROM (SELECT * EXCLUDE (age) FROM demographics JOIN anchors USING (subject_id, hadm_id, stay_id))
    UNPIVOT INCLUDE NULLS (label FOR feature IN (gender, anchor_year_group, admission_type, ethnicity))
), cells AS (
    SELECT *, date_trunc('quarter', t)::DATE AS quarter_start, number IS NULL AND label IS NULL AS missing,
        5 * (rank() OVER (PARTITION BY feature ORDER BY t) - 1) < 4 * count(*) OVER (PARTITION BY feature) AS baseline
    FROM (
        SELECT feature, t, round(value, 6) AS number, NULL::VARCHAR AS label FROM case_values
        UNION ALL SELECT feature, t, NULL, label FROM texts
    )
), counted AS (
    SELECT feature, q AS quarter_start, number, label, count_if(quarter_start = q) AS own, count_if(baseline) AS base
    FROM cells, (SELECT DISTINCT quarter_start AS q FROM cells) WHERE NOT missing GROUP BY feature, q, number, label
), excess AS (
    SELECT *, own / nullif(sum(own) OVER whole, 0) - base / nullif(sum(base) OVER whole, 0) AS difference
    FROM counted WINDOW whole AS (PARTITION BY feature, quarter_start)
), distances AS (
    SELECT feature, quarter_start, if(count(label) > 0, sum(abs(difference)) / 2, max(abs(gap))) AS distance
    FROM (SELECT *, sum(difference) OVER (PARTITION BY feature, quarter_start ORDER BY number) AS gap FROM excess)
    GROUP BY ALL
), baselines AS (
    SELECT feature, avg(missing::INT) AS baseline_missing_share FROM cells WHERE baseline GROUP BY ALL
)
SELECT feature, quarter_start, count(*) AS case_count, avg(missing::INT) AS missing_share, baseline_missing_share,
    distance
FROM cells JOIN baselines USING (feature) LEFT JOIN distances USING (feature, quarter_start)
GROUP BY ALL
