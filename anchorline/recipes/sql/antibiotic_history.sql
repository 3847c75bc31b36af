-- Other than ASCII letters are blanked before lowering the case.
-- uses: anchors
SELECT a.* RENAME (t AS extubate_time), w.* FROM anchors a, LATERAL (
    SELECT (count(*) FILTER (contains(letters, 'linezolid')) > 0)::INT AS linezolid,
        (count(*) FILTER (contains(letters, 'vancomycin')) > 0)::INT AS vancomycin
    FROM (SELECT *, lower(regexp_replace(antibiotic, '[^A-Za-z]', ' ', 'g')) AS letters FROM medications) m
    WHERE m.subject_id = a.subject_id AND drug = 'antibiotic' AND starttime < t
) w
