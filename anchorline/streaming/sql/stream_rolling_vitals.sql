-- Each reading counts at the four whole hours after it.
SELECT subject_id, date_trunc('hour', charttime) + to_hours(ahead) AS window_end, count(*) AS readings,
    avg(heart_rate) AS heart_rate, avg(resp_rate) AS resp_rate, avg(spo2) AS spo2, avg(ifnull(mbp, mbp_ni)) AS mbp,
    min(gcs) AS gcs
FROM (SELECT *, unnest([1, 2, 3, 4]) AS ahead FROM vital_signs WHERE charttime IS NOT NULL)
GROUP BY ALL
