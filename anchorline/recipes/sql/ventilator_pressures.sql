-- uses: ventilator_means
SELECT subject_id, hadm_id, stay_id, psv_level, mean_airway_pressure, mip FROM ventilator_means
