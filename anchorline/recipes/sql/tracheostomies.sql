-- Repeats stay repeated.
SELECT subject_id, hadm_id, stay_id, starttime, if(itemid = 226237, 'open', 'percutaneous') AS technique
FROM procedureevents WHERE itemid IN (225448, 226237)
