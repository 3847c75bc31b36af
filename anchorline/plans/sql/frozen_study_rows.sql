-- The study's rows from what was recorded before the end of a data freeze, which the enclosing statement supplies.
WITH procedureevents AS (FROM main.procedureevents WHERE storetime < (FROM freeze_end)),
    vital_signs AS (FROM main.vital_signs WHERE storetime < (FROM freeze_end)),
    lab_results AS (FROM main.lab_results WHERE storetime < (FROM freeze_end)),
    ventilator_setting AS (FROM main.ventilator_setting WHERE storetime < (FROM freeze_end)),
    stay_events AS (FROM main.stay_events WHERE storetime < (FROM freeze_end))
FROM ({{study_rows}})
