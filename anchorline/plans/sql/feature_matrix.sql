-- All blocks side by side.
-- uses: anchor_outcomes, baseline_attributes, body_mass_index, organ_failure_scores, breathing_trials, bedside_vitals
-- uses: ventilator_means, respiratory_indices, lab_panel_means, arterial_blood_gas, merged_labs, fluid_totals
-- uses: transfusions, infusion_exposure, antibiotic_exposure, renal_replacement, ventilation_hours
SELECT subject_id, hadm_id, stay_id, t - INTERVAL 4 HOUR AS starttime, t AS endtime, t AS extubate_time,
    baseline_attributes.* EXCLUDE (subject_id, hadm_id, stay_id, sapsii, io_time), weight, height, bmi, sapsii,
    COLUMNS('_24hours$'), gcs, COLUMNS('^sbt_'), bedside_vitals.* EXCLUDE (subject_id, hadm_id, stay_id, gcs),
    plateau_pressure, tidal_volume, peep, rsb, psv_level, mean_airway_pressure, mip,
    lab_panel_means.* EXCLUDE (subject_id, hadm_id, stay_id),
    ph, pao2, paco2, fio2, pao2fio2ratio, so2, baseexcess, bicarbonate, aado2, totalco2,
    hematocrit, hemoglobin, chloride, calcium, potassium, sodium, lactate, clucose, spo2fio2ratio, rox_index,
    io_time, urine_output, col_amount, cry_amount, COLUMNS('^trans_'),
    heparin_use, antibiotic_types, linezolid, vancomycin, crrt_use, vaso_use, vent_duration,
    anchor_outcomes.* EXCLUDE (subject_id, hadm_id, stay_id, t)
FROM anchor_outcomes
NATURAL JOIN baseline_attributes NATURAL JOIN body_mass_index NATURAL JOIN organ_failure_scores
NATURAL JOIN breathing_trials NATURAL JOIN bedside_vitals NATURAL JOIN ventilator_means NATURAL JOIN respiratory_indices
NATURAL JOIN lab_panel_means NATURAL JOIN arterial_blood_gas NATURAL JOIN merged_labs
NATURAL JOIN fluid_totals NATURAL JOIN transfusions NATURAL JOIN renal_replacement
NATURAL JOIN infusion_exposure NATURAL JOIN antibiotic_exposure NATURAL JOIN ventilation_hours
