-- One row per non-null laboratory value.
FROM lab_results
UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (subject_id, charttime, storetime, panel, specimen_pred, comments))))
