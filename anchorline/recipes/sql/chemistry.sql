-- Four-hour means of the chemistry panel.
-- uses: panel_means
SELECT subject_id, hadm_id, stay_id, albumin, total_protein, aniongap, bun, creatinine, globulin,
    bicarbonate, chloride, calcium, potassium, glucose
FROM panel_means WHERE panel = 'chemistry'
