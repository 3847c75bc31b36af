-- Whether dialysis was charted as running.
-- uses: last_day_events
SELECT subject_id, hadm_id, stay_id, (count(*) FILTER (kind = 'crrt' AND system_active = 1) > 0)::INT AS crrt_use
FROM last_day_events GROUP BY ALL
