-- Each pressure falls back on its own.
SELECT subject_id, charttime, ifnull(mbp, mbp_ni) AS mbp, ifnull(sbp, sbp_ni) AS sbp, ifnull(dbp, dbp_ni) AS dbp
FROM vital_signs WHERE coalesce(mbp, mbp_ni, sbp, sbp_ni, dbp, dbp_ni) IS NOT NULL
