-- The attributes of each anchor's admission, patient and stay. A ten-thousandth of an hour is 360,000 microseconds.
-- uses: anchors
SELECT a.* EXCLUDE (t), hypertension, dm, copd, chf, mi, ckd, leu, st, ca, ld, charlson_comorbidity_index AS charlson,
    age, gender, anchor_year_group, admission_type, ethnicity, sapsii,
    if(intime > t - INTERVAL 24 HOUR, round(epoch_us(t - intime) / 360000) / 1e4, 24) AS io_time
FROM anchors a
LEFT JOIN patients USING (subject_id)
LEFT JOIN admissions USING (hadm_id)
LEFT JOIN icustays USING (stay_id)
