-- One row per anchor and episode, even if both of its bounds are in the window.
-- uses: anchor_drugs
SELECT subject_id, hadm_id, stay_id, t AS extubate_time, drug, starttime, endtime FROM anchor_drugs
WHERE by_endpoint
    AND drug IN ('heparin', 'dobutamine', 'dopamine', 'epinephrine', 'norepinephrine', 'phenylephrine', 'vasopressin')
