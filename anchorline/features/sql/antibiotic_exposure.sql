-- Antibiotics started or stopped in the window. Other than ASCII letters are blanked before lowering the case.
-- uses: anchors, anchor_drugs
WITH ordered AS (
    SELECT *, lower(regexp_replace(antibiotic, '[^A-Za-z]', ' ', 'g')) AS letters
    FROM anchor_drugs WHERE by_endpoint AND drug = 'antibiotic'
)
SELECT subject_id, hadm_id, stay_id, count(DISTINCT antibiotic) AS antibiotic_types,
    (count(*) FILTER (contains(letters, 'linezolid')) > 0)::INT AS linezolid,
    (count(*) FILTER (contains(letters, 'vancomycin')) > 0)::INT AS vancomycin
FROM anchors NATURAL LEFT JOIN ordered
GROUP BY ALL
