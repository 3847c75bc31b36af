-- uses: anchor_outcomes
SELECT subject_id, hadm_id, stay_id, deathtime, dischtime, time_to_death, time_to_disch FROM anchor_outcomes
