-- uses: ventilator_means
SELECT subject_id, hadm_id, stay_id, plateau_pressure, tidal_volume, peep FROM ventilator_means
