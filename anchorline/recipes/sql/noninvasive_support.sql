-- uses: anchor_outcomes
SELECT subject_id, hadm_id, stay_id, niv_time, niv_duration, time_to_niv FROM anchor_outcomes
