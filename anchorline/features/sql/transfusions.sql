-- Volumes by blood product.
-- uses: last_day_events
SELECT subject_id, hadm_id, stay_id, ifnull(sum(amount) FILTER (product = 'RBC'), 0) AS trans_rbc,
    ifnull(sum(amount) FILTER (product = 'FFP'), 0) AS trans_ffp,
    ifnull(sum(amount) FILTER (product = 'platelet'), 0) AS trans_platelet
FROM (SELECT *, if(kind = 'blood_products', blood_products, NULL) AS product FROM last_day_events) GROUP BY ALL
