-- The four-hour mean of the natriuretic peptide.
-- uses: panel_means
SELECT subject_id, hadm_id, stay_id, nt_pro_bnp FROM panel_means WHERE panel = 'lab_other'
