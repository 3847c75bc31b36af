-- Each arterial oxygenation ratio with the latest, and then lowest, end-expiratory pressure of the six hours up to it.
WITH samples AS (
    SELECT DISTINCT subject_id, charttime, pao2fio2ratio FROM lab_results
    WHERE panel = 'bg' AND specimen_pred IN ('ART.', 'ART') AND charttime IS NOT NULL AND pao2fio2ratio > 0
)
SELECT s.*, v.charttime AS peep_time, peep,
    CASE WHEN ifnull(peep < 5, true) THEN NULL WHEN pao2fio2ratio <= 100 THEN 'severe'
        WHEN pao2fio2ratio <= 200 THEN 'moderate' WHEN pao2fio2ratio <= 300 THEN 'mild' ELSE 'none' END AS grade
FROM samples s
LEFT JOIN (FROM ventilator_setting WHERE peep IS NOT NULL) v
    ON v.subject_id = s.subject_id AND v.charttime BETWEEN s.charttime - INTERVAL 6 HOUR AND s.charttime
QUALIFY row_number() OVER (PARTITION BY s.subject_id, s.charttime, pao2fio2ratio ORDER BY peep_time DESC, peep) = 1
