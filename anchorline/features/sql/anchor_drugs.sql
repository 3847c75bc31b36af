-- Each anchor's drug episodes, and whether they meet its four-hour window by either rule.
-- uses: anchors
WITH owned AS (
    SELECT a.*, drug, antibiotic, starttime, endtime FROM anchors a JOIN medications USING (subject_id)
    WHERE drug = 'antibiotic'
    UNION ALL
    SELECT a.*, drug, antibiotic, starttime, endtime FROM anchors a JOIN medications USING (stay_id)
    WHERE drug <> 'antibiotic'
)
SELECT *, t - INTERVAL 4 HOUR AS opening,
    len(list_filter([starttime, endtime], lambda bound: bound >= t - INTERVAL 4 HOUR AND bound < t)) > 0 AS by_endpoint,
    (starttime < t AND endtime >= opening) IS TRUE AS by_overlap
FROM owned
