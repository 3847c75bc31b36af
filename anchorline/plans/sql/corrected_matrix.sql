-- The feature matrix of the distinct source rows that have known ids, a time and no reversed interval.
WITH known_patients AS (SELECT subject_id FROM patients), known_stays AS (SELECT stay_id FROM icustays),
procedureevents AS (
    SELECT DISTINCT * FROM main.procedureevents
    WHERE subject_id IN (FROM known_patients) AND hadm_id IN (SELECT hadm_id FROM admissions)
        AND stay_id IN (FROM known_stays)
), vital_signs AS (
    SELECT DISTINCT * FROM main.vital_signs WHERE subject_id IN (FROM known_patients) AND charttime IS NOT NULL
), lab_results AS (
    SELECT DISTINCT * FROM main.lab_results WHERE subject_id IN (FROM known_patients) AND charttime IS NOT NULL
), ventilator_setting AS (
    SELECT DISTINCT * FROM main.ventilator_setting WHERE subject_id IN (FROM known_patients) AND charttime IS NOT NULL
), stay_events AS (
    SELECT DISTINCT * FROM main.stay_events WHERE stay_id IN (FROM known_stays) AND charttime IS NOT NULL
), medications AS (
    SELECT DISTINCT * FROM main.medications
    WHERE subject_id IN (FROM known_patients) AND (stay_id IS NULL OR stay_id IN (FROM known_stays))
        AND starttime <= ifnull(endtime, starttime)
), ventilation_durations AS (
    SELECT DISTINCT * FROM main.ventilation_durations
    WHERE stay_id IN (FROM known_stays) AND starttime <= ifnull(endtime, starttime)
), sofa AS (
    SELECT DISTINCT * FROM main.sofa WHERE stay_id IN (FROM known_stays) AND starttime <= ifnull(endtime, starttime)
), weight_durations AS (
    SELECT DISTINCT * FROM main.weight_durations
    WHERE stay_id IN (FROM known_stays) AND starttime <= ifnull(endtime, starttime)
)
FROM ({{feature_matrix}})
