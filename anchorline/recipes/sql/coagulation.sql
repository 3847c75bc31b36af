-- Four-hour means of the coagulation panel.
-- uses: panel_means
SELECT subject_id, hadm_id, stay_id, fibrinogen, inr, pt, ptt FROM panel_means WHERE panel = 'coagulation'
