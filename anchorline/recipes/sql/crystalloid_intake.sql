-- uses: fluid_totals
SELECT subject_id, hadm_id, stay_id, cry_amount FROM fluid_totals
