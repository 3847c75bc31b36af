-- The full cohort. A row known on time is renumbered exactly if a late extubation precedes it.
-- uses: planned_extubations, extubation_cohort
SELECT c.*, CASE
    WHEN NOT e.on_time THEN 'inserted'
    WHEN EXISTS (FROM planned_extubations o WHERE o.hadm_id = e.hadm_id AND o.t < e.t AND NOT o.on_time) THEN 'updated'
    ELSE 'unchanged'
END AS change
FROM extubation_cohort c
JOIN planned_extubations e
    ON (e.subject_id, e.hadm_id, e.stay_id, e.t) = (c.subject_id, c.hadm_id, c.stay_id, c.extubate_time)
