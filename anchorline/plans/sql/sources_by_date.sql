-- The bedside readings of each day, how many came over a day late or at an unknown time, and when the last came.
SELECT 'vital_signs' AS table_name, charttime::DATE AS chart_date, count(*) AS row_count,
    count(*) FILTER (storetime IS NULL OR storetime > charttime + INTERVAL 24 HOUR) AS late_rows,
    max(storetime) AS last_storetime
FROM vital_signs
GROUP BY chart_date
