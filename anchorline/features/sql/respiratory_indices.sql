-- Ratios of the four-hour means.
-- uses: bedside_vitals, ventilator_means, arterial_blood_gas
SELECT subject_id, hadm_id, stay_id, 1000 * resp_rate / tidal_volume AS rsb, so2 / nullif(fio2, 0) AS spo2fio2ratio,
    spo2fio2ratio / nullif(resp_rate, 0) AS rox_index
FROM bedside_vitals NATURAL JOIN ventilator_means NATURAL JOIN arterial_blood_gas
