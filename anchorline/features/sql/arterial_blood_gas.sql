-- Four-hour means of the measures that only blood gas reports.
-- uses: panel_means
SELECT subject_id, hadm_id, stay_id, ph, po2 AS pao2, pco2 AS paco2, fio2, pao2fio2ratio, so2, baseexcess,
    aado2_calc AS aado2, totalco2, sodium, lactate
FROM panel_means WHERE panel = 'bg'
