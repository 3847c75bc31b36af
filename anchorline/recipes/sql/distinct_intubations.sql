-- Copies that differ only in when they were recorded are one intubation.
SELECT DISTINCT subject_id, hadm_id, stay_id, starttime AS intubate_time FROM procedureevents WHERE itemid = 224385
