-- The main laboratory's mean, or else that of arterial blood gas.
-- uses: panel_means, chemistry, blood_count
SELECT subject_id, hadm_id, stay_id, ifnull(main.bicarbonate, gas.bicarbonate) AS bicarbonate,
    ifnull(main.hematocrit, gas.hematocrit) AS hematocrit, ifnull(main.hemoglobin, gas.hemoglobin) AS hemoglobin,
    ifnull(main.chloride, gas.chloride) AS chloride, ifnull(main.calcium, gas.calcium) AS calcium,
    ifnull(main.potassium, gas.potassium) AS potassium, ifnull(main.glucose, gas.glucose) AS clucose
FROM (FROM chemistry NATURAL JOIN blood_count) main
JOIN (FROM panel_means WHERE panel = 'bg') gas USING (subject_id, hadm_id, stay_id)
