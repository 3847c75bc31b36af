-- The airway procedures with their labels, repeats included.
SELECT subject_id, hadm_id, stay_id, starttime AS charttime, procedure
FROM procedureevents
JOIN (VALUES
    (224385, 'Intubation'),
    (225448, 'Percutaneous Tracheostomy'),
    (225468, 'Unplanned Extubation (patient-initiated)'),
    (225477, 'Unplanned Extubation (non-patient initiated)'),
    (226237, 'Open Tracheostomy'),
    (227194, 'Extubation')
) AS codes(itemid, procedure) USING (itemid)
