-- Each id triple of the procedures, once for every problem it has.
WITH triples AS (
    SELECT subject_id, hadm_id, stay_id, count(*) AS procedure_rows,
        count(*) FILTER (itemid = 227194) AS extubation_rows
    FROM procedureevents GROUP BY ALL
), problems AS (
    SELECT *, 'unknown_patient' AS problem FROM triples ANTI JOIN patients USING (subject_id)
    UNION SELECT *, 'unknown_admission' FROM triples ANTI JOIN admissions USING (hadm_id)
    UNION SELECT *, 'unknown_stay' FROM triples ANTI JOIN icustays USING (stay_id)
    UNION SELECT p.*, 'wrong_admission' FROM triples p JOIN icustays s USING (stay_id) WHERE s.hadm_id <> p.hadm_id
    UNION SELECT p.*, 'wrong_patient' FROM triples p JOIN icustays s USING (stay_id) WHERE s.subject_id <> p.subject_id
    UNION SELECT p.*, 'wrong_patient' FROM triples p JOIN admissions a USING (hadm_id)
    WHERE a.subject_id <> p.subject_id
)
SELECT subject_id, hadm_id, stay_id, problem, procedure_rows, extubation_rows FROM problems
