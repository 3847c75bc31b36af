-- A pressure of zero gives no index.
SELECT subject_id, charttime, heart_rate / ifnull(sbp, sbp_ni) AS shock_index
FROM vital_signs WHERE heart_rate IS NOT NULL AND ifnull(sbp, sbp_ni) <> 0
