-- Product names match exactly.
SELECT stay_id, ifnull(sum(amount) FILTER (blood_products = 'RBC'), 0) AS trans_rbc,
    ifnull(sum(amount) FILTER (blood_products = 'FFP'), 0) AS trans_ffp,
    ifnull(sum(amount) FILTER (blood_products = 'platelet'), 0) AS trans_platelet
FROM stay_events WHERE kind = 'blood_products' AND blood_products IN ('RBC', 'FFP', 'platelet') GROUP BY stay_id
