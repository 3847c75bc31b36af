-- uses: bedside_vitals
SELECT subject_id, hadm_id, stay_id, heart_rate, resp_rate, mbp, sbp, dbp, spo2, temperature FROM bedside_vitals
