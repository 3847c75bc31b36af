-- uses: anchor_outcomes
SELECT subject_id, hadm_id, stay_id, reintubate_time, time_to_reintubation FROM anchor_outcomes
