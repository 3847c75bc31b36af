-- The included extubations: no earlier one in the admission, and not known to be a minor's.
-- uses: planned_extubations
SELECT subject_id, hadm_id, stay_id, t
FROM planned_extubations e
WHERE NOT EXISTS (FROM planned_extubations earlier WHERE earlier.hadm_id = e.hadm_id AND earlier.t < e.t)
    AND hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE age < 18)
