-- Four-hour means of the liver panel.
-- uses: panel_means
SELECT subject_id, hadm_id, stay_id, alt, ast, alp, bilirubin_total AS tbil, bilirubin_direct AS dbil,
    bilirubin_indirect AS ibil
FROM panel_means WHERE panel = 'enzyme'
