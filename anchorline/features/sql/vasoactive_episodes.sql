-- The distinct periods on any vasoactive drug.
SELECT DISTINCT stay_id, starttime, endtime FROM medications
WHERE drug IN ('dobutamine', 'dopamine', 'epinephrine', 'norepinephrine', 'phenylephrine', 'vasopressin')
