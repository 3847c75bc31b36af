-- Specimen labels match exactly.
SELECT subject_id, charttime, ph, po2 AS pao2, pco2 AS paco2, ifnull(fio2_chartevents, fio2) AS fio2, pao2fio2ratio,
    so2, baseexcess, aado2_calc AS aado2, totalco2, sodium, lactate
FROM lab_results WHERE panel = 'bg' AND specimen_pred IN ('ART.', 'ART')
