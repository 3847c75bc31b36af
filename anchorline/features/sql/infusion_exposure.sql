-- Infusions that started or ended in the window.
-- uses: anchors, anchor_drugs
SELECT subject_id, hadm_id, stay_id, (count(*) FILTER (drug = 'heparin') > 0)::INT AS heparin_use,
    (count(*) FILTER (drug IN ('dobutamine', 'dopamine', 'epinephrine', 'norepinephrine', 'phenylephrine',
        'vasopressin')) > 0)::INT AS vaso_use
FROM anchors NATURAL LEFT JOIN (FROM anchor_drugs WHERE by_endpoint)
GROUP BY ALL
