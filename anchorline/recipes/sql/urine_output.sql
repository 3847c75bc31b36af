-- uses: fluid_totals
SELECT subject_id, hadm_id, stay_id, urine_output FROM fluid_totals
