-- Four-hour means of the complete blood count.
-- uses: panel_means
SELECT subject_id, hadm_id, stay_id, mch, mchc, mcv, platelet, rbc, rdw, wbc, hematocrit, hemoglobin
FROM panel_means WHERE panel = 'complete_blood_count'
