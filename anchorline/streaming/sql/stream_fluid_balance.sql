-- Daily volumes by kind, and their signed sum.
SELECT stay_id, charttime::DATE AS chart_date,
    sum(if(kind = 'crystalloid_bolus', amount, 0)) AS cry_amount,
        sum(if(kind = 'colloid_bolus', amount, 0)) AS col_amount,
    sum(if(kind = 'blood_products', amount, 0)) AS blood_amount,
        sum(if(kind = 'urine_output', amount, 0)) AS urine_output,
    sum(if(kind = 'urine_output', -amount, amount)) AS balance
FROM stay_events
WHERE charttime IS NOT NULL AND amount IS NOT NULL
    AND kind IN ('crystalloid_bolus', 'colloid_bolus', 'blood_products', 'urine_output')
GROUP BY ALL
