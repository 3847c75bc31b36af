-- The names of the numeric features, whether or not there are any cases.
-- uses: feature_matrix
SELECT feature FROM (
    SELECT count(COLUMNS(* EXCLUDE (
        subject_id, hadm_id, stay_id, starttime, endtime, extubate_time,
        gender, anchor_year_group, admission_type, ethnicity,
        deathtime, time_to_death, dischtime, time_to_disch, reintubate_time, time_to_reintubation,
        niv_time, niv_duration, time_to_niv
    ))) FROM feature_matrix
) UNPIVOT (present FOR feature IN (COLUMNS(*)))
