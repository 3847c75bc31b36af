-- Every planned extubation, numbered by counting the admission's earlier ones.
-- uses: planned_extubations
WITH numbered AS (
    SELECT e.*, 1 + (SELECT count(*) FROM planned_extubations o WHERE o.hadm_id = e.hadm_id AND o.t < e.t) AS ext_num
    FROM planned_extubations e
)
SELECT n.subject_id, hadm_id, stay_id, t AS extubate_time, age, ext_num, t - INTERVAL 4 HOUR AS starttime, t AS endtime,
    (ext_num > 1 OR (age < 18) IS TRUE)::INT AS excluded
FROM numbered n
LEFT JOIN admissions USING (hadm_id)
